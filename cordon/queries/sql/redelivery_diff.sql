WITH copies AS (
  SELECT source_file, delivered_at, struct_pack(*COLUMNS(* EXCLUDE (source_file, delivered_at, n))) AS trip, n
  FROM (SELECT *, count(*) AS n FROM (FROM yellow_redeliveries UNION ALL BY NAME FROM yellow_trips) GROUP BY ALL)
), versions AS (
  SELECT source_file, delivered_at, sum(n) AS size,
         lag(delivered_at) OVER in_time AS previous_at, coalesce(lag(sum(n)) OVER in_time, 0) AS previous_size
  FROM copies
  GROUP BY source_file, delivered_at
  WINDOW in_time AS (PARTITION BY source_file ORDER BY delivered_at NULLS FIRST)
), shared AS (
  SELECT v.source_file, v.delivered_at, sum(least(later.n, earlier.n)) AS kept
  FROM versions v
  JOIN copies later USING (source_file, delivered_at)
  JOIN copies earlier ON earlier.source_file = v.source_file AND earlier.trip IS NOT DISTINCT FROM later.trip
   AND earlier.delivered_at IS NOT DISTINCT FROM v.previous_at
  GROUP BY ALL
)
SELECT source_file, delivered_at, CAST(coalesce(kept, 0) AS BIGINT) AS rows_kept,
       CAST(size - rows_kept AS BIGINT) AS rows_added, CAST(previous_size - rows_kept AS BIGINT) AS rows_removed
FROM versions LEFT JOIN shared USING (source_file, delivered_at)
WHERE delivered_at IS NOT NULL
