SELECT count(precipitation) AS pair_count, nullif(corr(trip_count, precipitation), 'NaN') AS rain_elasticity
FROM (SELECT pickup_date AS date, count(*) AS trip_count FROM clean WHERE contains(source_file, '2025') GROUP BY ALL)
JOIN rain USING (date)
HAVING EXISTS (FROM judged WHERE verdict = 'usable' AND site = 'central' AND request_year = 2025)
