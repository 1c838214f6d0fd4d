-- uses: scoring_chances
SELECT season, posteam, player_id, count(*) FILTER (is_target) AS targets, count(*) FILTER (NOT is_target) AS carries,
    count(*) FILTER (scored) AS touchdowns, count(*) / sum(count(*)) OVER (PARTITION BY season, posteam) AS share
FROM scoring_chances
WHERE posteam IS NOT NULL AND yardline_100 BETWEEN 1 AND 20
GROUP BY season, posteam, player_id
