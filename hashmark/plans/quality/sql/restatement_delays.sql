WITH lines AS (
    SELECT season, week, count(DISTINCT loaded_at) AS deliveries,
        epoch(max(loaded_at)) - epoch(min(loaded_at)) AS seconds_open,
        list(if(isnan(fantasy_points_ppr), NULL, fantasy_points_ppr) ORDER BY loaded_at) AS scores
    FROM weekly_stats
    WHERE player_id IS NOT NULL AND week IS NOT NULL
    GROUP BY player_id, season, week
)
SELECT season, week, count(*) AS lines, count(*) FILTER (deliveries > 1) AS restated,
    count(*) FILTER (scores[1] IS DISTINCT FROM scores[-1]) AS rescored, max(seconds_open) / 86400 AS days_until_final
FROM lines
GROUP BY season, week
