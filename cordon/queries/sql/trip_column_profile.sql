SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM trips UNPIVOT INCLUDE NULLS (
  value FOR column_name IN (vendor_id, pickup_loc, dropoff_loc, trip_distance, fare, total_amount, congestion_surcharge)
)
GROUP BY ALL
