-- uses: current_plays
WITH connections AS (
    SELECT season, passer_player_id, receiver_player_id, count(*) AS targets,
        count(*) FILTER (complete_pass = 1) AS receptions,
        coalesce(sum(yards_gained) FILTER (complete_pass = 1), 0)::BIGINT AS yards
    FROM current_plays
    WHERE passer_player_id IS NOT NULL AND receiver_player_id IS NOT NULL
    GROUP BY ALL
)
SELECT season, passer_player_id,
    (row_number() OVER (passer ORDER BY targets DESC, yards DESC, receiver_player_id))::INT AS place,
    receiver_player_id, targets, receptions, yards, targets / sum(targets) OVER passer AS share
FROM connections
WINDOW passer AS (PARTITION BY season, passer_player_id)
QUALIFY place <= 3
