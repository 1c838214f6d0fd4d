-- Regular-season lines of any season that have a total of the service's own, with a column per scored stat.
-- uses: parse_projection_stats
SELECT sleeper_id, season,
    sum(if(stat = 'pass_yd', number, 0)) AS pass_yd,
    sum(if(stat = 'pass_td', number, 0)) AS pass_td,
    sum(if(stat = 'pass_int', number, 0)) AS pass_int,
    sum(if(stat = 'pass_2pt', number, 0)) AS pass_2pt,
    sum(if(stat = 'rush_yd', number, 0)) AS rush_yd,
    sum(if(stat = 'rush_td', number, 0)) AS rush_td,
    sum(if(stat = 'rush_2pt', number, 0)) AS rush_2pt,
    sum(if(stat = 'rec_yd', number, 0)) AS rec_yd,
    sum(if(stat = 'rec_td', number, 0)) AS rec_td,
    sum(if(stat = 'rec_2pt', number, 0)) AS rec_2pt,
    sum(if(stat = 'rec', number, 0)) AS rec,
    sum(if(stat = 'fum_lost', number, 0)) AS fum_lost
FROM (SELECT *, coalesce(value, 0) AS number FROM parse_projection_stats WHERE season_type = 'regular')
GROUP BY sleeper_id, season
HAVING bool_or(starts_with(stat, 'pts_'))
