SELECT CAST(dayofweek(pickup_date) AS INTEGER) AS dow, CAST(hour(pickup_time) AS INTEGER) AS hour,
       avg(speed_mph) AS avg_speed
FROM clean
GROUP BY ALL
