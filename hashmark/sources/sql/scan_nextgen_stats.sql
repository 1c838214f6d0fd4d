SELECT * FROM tracking_receiving WHERE season = 2025
