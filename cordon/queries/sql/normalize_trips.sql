SELECT pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, total_amount, congestion_surcharge,
       vendor_id, taxi_type
FROM trips
