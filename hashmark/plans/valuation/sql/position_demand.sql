SELECT * FROM (VALUES ('QB', 24), ('RB', 34), ('WR', 48), ('TE', 14)) demands (position, demand)
