SELECT pickup_date AS date, count(*) AS trip_count FROM clean GROUP BY ALL
