-- uses: routes_run, receiving_production
SELECT * FROM routes_run JOIN receiving_production USING (season, gsis_id)
