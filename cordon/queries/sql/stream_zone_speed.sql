SELECT time_bucket(INTERVAL 15 MINUTE, dropoff_time) - to_minutes(earlier) AS window_start, count(*) AS trip_count,
       avg(speed_mph) AS avg_speed
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM placed)
WHERE pickup_in_zone AND dropoff_in_zone AND speed_mph IS NOT NULL
GROUP BY window_start
