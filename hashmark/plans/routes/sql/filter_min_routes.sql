-- uses: routes_run
SELECT * FROM routes_run WHERE routes_est >= 50
