WITH objects AS (
    SELECT sleeper_id, season, season_type,
        CASE WHEN json_valid(stats) THEN CASE WHEN json_type(stats) = 'OBJECT' THEN stats END END AS line
    FROM projections
), texts AS (
    SELECT sleeper_id, season, season_type, e.key AS stat, arg_max_null(e.value ->> '$', e.id) AS text
    FROM objects, json_each(line) e
    GROUP BY ALL
)
SELECT * EXCLUDE (text),
    CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN text::DOUBLE END AS value
FROM texts
