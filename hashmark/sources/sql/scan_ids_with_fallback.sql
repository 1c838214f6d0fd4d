SELECT * FROM platform_ids
