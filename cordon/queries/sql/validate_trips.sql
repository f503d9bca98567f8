SELECT source_file,
       CASE WHEN pickup_time IS NULL OR dropoff_time IS NULL THEN 'missing_time'
            WHEN pickup_month <> file_month THEN 'outside_file_month'
            WHEN p.locationid IS NULL OR d.locationid IS NULL THEN 'unknown_location'
            WHEN coalesce(trip_distance, -1) < 0 THEN 'bad_distance'
            WHEN coalesce(fare, -1) < 0 THEN 'bad_fare'
            ELSE 'accepted' END AS verdict,
       count(*) AS row_count
FROM trips
LEFT JOIN taxi_zones p ON p.locationid = pickup_loc
LEFT JOIN taxi_zones d ON d.locationid = dropoff_loc
GROUP BY ALL
