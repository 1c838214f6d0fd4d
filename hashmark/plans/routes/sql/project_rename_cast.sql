-- uses: refresh_yprr
SELECT * FROM refresh_yprr
