SELECT weather_site AS site, pickup_date AS date, count(*) AS trip_count,
       (SELECT max(precipitation) FROM site_rain r WHERE r.site = weather_site AND r.date = pickup_date)
         AS precipitation
FROM clean JOIN taxi_zones ON locationid = pickup_loc
WHERE weather_site IS NOT NULL AND year(pickup_date) = 2025
GROUP BY weather_site, pickup_date
