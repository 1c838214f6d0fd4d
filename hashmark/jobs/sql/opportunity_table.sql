SELECT * FROM opportunity WHERE season = 2025 AND model_version = 'latest' AND position IN ('QB', 'RB', 'WR', 'TE')
