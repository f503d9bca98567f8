WITH suspicious AS (
  SELECT vendor_id, pickup_loc, pickup_time,
         pickup_time - to_minutes(30) > lag(pickup_time) OVER (PARTITION BY vendor_id, pickup_loc ORDER BY pickup_time)
           AS after_pause
  FROM classified
  WHERE fraud_reason IS NOT NULL AND vendor_id IS NOT NULL AND pickup_loc IS NOT NULL AND pickup_time IS NOT NULL
)
SELECT vendor_id, pickup_loc, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup, count(*) AS trip_count
FROM (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY vendor_id, pickup_loc ORDER BY pickup_time) AS pauses
  FROM suspicious
)
GROUP BY vendor_id, pickup_loc, pauses
HAVING trip_count >= 3
