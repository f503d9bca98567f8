WITH december AS (
  SELECT day(pickup_date) AS day, if(year(pickup_date) = 2023, 0.3, 0.7) AS expected, 0 AS actual
  FROM trips
  WHERE taxi_type = 'yellow' AND pickup_month = file_month AND file_month IN ('2023-12-01', '2024-12-01')
  UNION ALL
  SELECT day(tpep_pickup_datetime), 0, 1
  FROM yellow_redeliveries
  WHERE source_file = 'yellow_tripdata_2025-12.parquet'
  QUALIFY delivered_at = max(delivered_at) OVER () AND strftime(tpep_pickup_datetime, '%Y-%m') = '2025-12'
  UNION ALL
  SELECT unnest(range(1, 32)), 0, 0
)
SELECT CAST(day AS INTEGER) AS day, CAST(sum(expected) AS DOUBLE) AS expected_trips,
       CAST(sum(actual) AS BIGINT) AS actual_trips, expected_trips / nullif(actual_trips, 0) AS expected_to_actual
FROM december
GROUP BY day
