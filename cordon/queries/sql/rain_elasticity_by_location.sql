WITH pickups AS (
  SELECT pickup_loc, pickup_date, count(*) AS n FROM clean GROUP BY ALL
)
SELECT locationid, count(precipitation) AS pair_count,
       nullif(corr(coalesce(n, 0), precipitation), 'NaN') AS rain_elasticity
FROM taxi_zones
LEFT JOIN (FROM site_rain WHERE date IN (SELECT pickup_date FROM pickups)) ON site = weather_site
LEFT JOIN pickups ON pickup_loc = locationid AND pickup_date = date
GROUP BY locationid
