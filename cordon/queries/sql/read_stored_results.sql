WITH audited AS (
  SELECT * FROM classified WHERE contains(source_file, '2025')
), sizes (name, row_count, column_count) AS (
  SELECT 'border_stats.parquet', count(DISTINCT (dropoff_loc, year(pickup_date))), 3
  FROM audited WHERE fraud_reason IS NULL AND dropoff_loc IN (142, 143, 238, 239)
  UNION ALL
  SELECT 'velocity_heatmap.parquet', count(DISTINCT (dayofweek(pickup_date), hour(pickup_time))), 3
  FROM audited WHERE fraud_reason IS NULL
  UNION ALL
  SELECT 'fraud_audit.csv', count(fraud_reason), 14 FROM audited
  UNION ALL
  SELECT 'rain_elasticity.txt', max(1), max(1)
  FROM judged WHERE verdict = 'usable' AND site = 'central' AND request_year = 2025
  UNION ALL
  SELECT unnest(['absent.parquet', 'border_stats.xlsx']), NULL, NULL
)
SELECT name, row_count IS NOT NULL AS available, row_count, column_count FROM sizes
