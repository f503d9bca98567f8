WITH reasons AS (
  SELECT pickup_month, vendor_id, fraud_reason, count(*) AS n, count(fraud_reason) AS flagged,
         list_position(['Impossible Speed', 'Short Duration', 'Stationary Ride', 'High Fare'], fraud_reason) AS rule
  FROM classified
  WHERE pickup_time IS NOT NULL AND vendor_id IS NOT NULL
  GROUP BY ALL
)
SELECT pickup_month, vendor_id, CAST(sum(n) AS BIGINT) AS trip_count, CAST(sum(flagged) AS BIGINT) AS flagged_trips,
       100 * flagged_trips / trip_count AS flagged_pct,
       CAST(rank() OVER (PARTITION BY pickup_month ORDER BY flagged_pct DESC) AS INTEGER) AS vendor_rank,
       first(fraud_reason ORDER BY flagged DESC, rule) AS top_reason
FROM reasons
GROUP BY pickup_month, vendor_id
