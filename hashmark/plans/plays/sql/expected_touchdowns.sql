-- uses: scoring_chances
SELECT season, player_id, count(*) AS chances, count(*) FILTER (scored) AS touchdowns, sum(worth) AS expected_touchdowns
FROM (
    SELECT *, avg(scored::INT) OVER (PARTITION BY is_target, yardline_100) AS worth
    FROM scoring_chances
    WHERE yardline_100 IS NOT NULL
)
GROUP BY season, player_id
