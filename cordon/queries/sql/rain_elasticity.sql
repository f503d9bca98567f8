SELECT count(precipitation) AS pair_count, nullif(corr(trip_count, precipitation), 'NaN') AS rain_elasticity
FROM (SELECT pickup_date AS date, count(*) AS trip_count FROM clean GROUP BY ALL)
JOIN rain USING (date)
