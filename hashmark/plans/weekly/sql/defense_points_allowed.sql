-- uses: weekly_tenths
WITH defenses AS (
    SELECT season, opponent_team AS defense, position, count(DISTINCT (week, team)) AS games, sum(tenths) AS tenths
    FROM weekly_tenths
    WHERE season_type = 'REG' AND team IS NOT NULL AND opponent_team IS NOT NULL
    GROUP BY ALL
)
SELECT season, defense, position, games, tenths / 10 AS points, tenths / 10 / games AS points_per_game,
    1 + (
        SELECT count(*) FROM defenses o
        WHERE o.season = d.season AND o.position = d.position AND o.tenths * d.games > d.tenths * o.games
    ) AS matchup_rank
FROM defenses d
