SELECT DISTINCT player_id, season, week, season_type, position, team, opponent_team, loaded_at,
    round(
        coalesce(list_sum([
            4 * passing_yards, 400 * passing_tds, -200 * passing_interceptions, 10 * rushing_yards,
            10 * receiving_yards, 600 * rushing_tds, 600 * receiving_tds, 200 * passing_2pt_conversions,
            200 * rushing_2pt_conversions, 200 * receiving_2pt_conversions, -200 * fumbles_lost,
            CASE position WHEN 'QB' THEN 0 WHEN 'TE' THEN 100 ELSE 50 END * receptions
        ]), 0) / 10
    )::BIGINT AS tenths
FROM weekly_stats
WHERE player_id IS NOT NULL AND week IS NOT NULL
