-- The published auction values, except for the time of the run.
-- uses: assign_tiers, value_rankings, resolve_player_ids
SELECT i.gsis_id AS player_id, i.name AS player_name, r.rank, r.position, t.auction_value, t.tier, t.tier_desc,
    printf('%s%d · %.0f proj pts', r.position, r.pos_rank, r.proj_pts) AS ranking_note,
    'Sleeper 2026 proj · VOR + SF premium' AS data_source
FROM value_rankings r
JOIN assign_tiers t USING (sleeper_id)
JOIN resolve_player_ids i USING (sleeper_id)
