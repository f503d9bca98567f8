SELECT taxi_type, vendor_id, pickup_time, dropoff_time, pickup_loc, dropoff_loc, charge.total_amount,
       charge.congestion_surcharge, charge.source_file AS charge_file, refund.source_file AS refund_file
FROM trips charge JOIN trips refund USING (taxi_type, vendor_id, pickup_time, dropoff_time, pickup_loc, dropoff_loc)
WHERE charge.total_amount > 0 AND refund.total_amount = -charge.total_amount
