SELECT pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, total_amount, congestion_surcharge,
       vendor_id, taxi_type, duration_minutes, speed_mph, is_fraud, fraud_reason
FROM classified
