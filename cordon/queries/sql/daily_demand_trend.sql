WITH days AS (
  SELECT taxi_type, CAST(unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT unnest(['yellow', 'green']) AS taxi_type)
), counts AS (
  SELECT taxi_type, pickup_date, count(*) AS n FROM clean GROUP BY ALL
)
SELECT taxi_type, date, CAST(coalesce(sum(n) FILTER (pickup_date = date), 0) AS BIGINT) AS trip_count,
       coalesce(sum(n) FILTER (date - pickup_date BETWEEN 0 AND 6), 0) / 7 AS avg_7_days,
       CAST(coalesce(sum(n) FILTER (date - pickup_date = 364), 0) AS BIGINT) AS year_ago_count,
       100 * (trip_count - year_ago_count) / nullif(year_ago_count, 0) AS change_pct
FROM days LEFT JOIN counts USING (taxi_type)
GROUP BY taxi_type, date
