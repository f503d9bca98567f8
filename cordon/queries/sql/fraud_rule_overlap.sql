SELECT (speed_mph > 65) IS TRUE AS impossible_speed, (seconds < 60) IS TRUE AS short_duration,
       (trip_distance = 0 AND fare > 0) IS TRUE AS stationary_ride, (fare > 1000) IS TRUE AS high_fare,
       count(*) AS trip_count, sum(fare) AS fare_sum
FROM classified
GROUP BY ALL
