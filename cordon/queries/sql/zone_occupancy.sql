WITH changes (instant, change) AS (
  SELECT unnest([pickup_time, dropoff_time]), unnest([1, -1]) FROM tolled WHERE seconds IS NOT NULL
  UNION ALL
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)), 0
), levels AS (
  SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS under_way,
         (epoch_us(lead(instant) OVER (ORDER BY instant)) - epoch_us(instant)) / 3.6e9 AS hours
  FROM changes
  GROUP BY instant
)
SELECT CAST(instant AS DATE) AS date, CAST(max(under_way) AS BIGINT) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at, sum(under_way * hours) AS vehicle_hours
FROM levels
WHERE year(instant) IN (2024, 2025) AND under_way > 0
GROUP BY ALL
