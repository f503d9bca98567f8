SELECT pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, total_amount, congestion_surcharge,
       vendor_id, taxi_type, count(*) AS copies, count(DISTINCT source_file) AS file_count,
       min(source_file) AS first_file
FROM trips
GROUP BY ALL
HAVING copies > 1
