SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (
  SELECT taxi_type, vendor_id,
         lag(pickup_time) OVER (PARTITION BY taxi_type, vendor_id ORDER BY pickup_time) AS gap_start,
         pickup_time AS gap_end
  FROM trips
  WHERE vendor_id IS NOT NULL AND pickup_month = file_month
)
WHERE gap_hours > 24
