SELECT player_gsis_id, season, count(DISTINCT week) AS weeks, sum(t.targets)::BIGINT AS targets,
    weighted_avg(if(isnan(t.avg_cushion), NULL, t.avg_cushion), t.targets) AS avg_cushion,
    weighted_avg(if(isnan(t.avg_separation), NULL, t.avg_separation), t.targets) AS avg_separation,
    weighted_avg(if(isnan(t.avg_intended_air_yards), NULL, t.avg_intended_air_yards), t.targets)
        AS avg_intended_air_yards
FROM (SELECT DISTINCT * FROM tracking_receiving) t
WHERE player_gsis_id IS NOT NULL AND week >= 1 AND t.targets > 0
GROUP BY player_gsis_id, season
