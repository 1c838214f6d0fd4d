SELECT * FROM tracking_passing
UNION ALL BY NAME SELECT * FROM tracking_receiving
UNION ALL BY NAME SELECT * FROM tracking_rushing
