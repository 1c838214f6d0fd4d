-- Every name of the registry and the directory, with the form in which it is compared.
-- uses: compose_full_names
WITH stripped AS (
    SELECT name, regexp_replace(lower(name), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
    FROM (SELECT display_name AS name FROM player_master UNION SELECT name FROM compose_full_names)
)
SELECT name,
    text.replace('.', '').replace('''', '').replace('-', ' ')
        .replace(' jr', '').replace(' sr', '').replace(' iii', '').replace(' ii', '') AS normalized
FROM stripped
WHERE name IS NOT NULL
