SELECT pickup_time + to_years(1) AS pickup_time, dropoff_time + to_years(1) AS dropoff_time, pickup_loc, dropoff_loc,
       trip_distance, fare, total_amount, congestion_surcharge, vendor_id, taxi_type
FROM trips
