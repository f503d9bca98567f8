SELECT CAST(grouping(pickup_month, taxi_type, vendor_id) AS INTEGER) AS rolled_up, pickup_month, taxi_type, vendor_id,
       count(*) FILTER (congestion_surcharge > 0) AS paid_trips,
       count(*) FILTER (congestion_surcharge <= 0) AS unpaid_trips,
       count(*) FILTER (congestion_surcharge IS NULL) AS unknown_trips,
       100 * paid_trips / count(*) AS compliance_rate
FROM tolled
GROUP BY CUBE (pickup_month, taxi_type, vendor_id)
HAVING count(*) > 0
