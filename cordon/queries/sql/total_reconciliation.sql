WITH gaps AS (
  SELECT *, 100 * total_amount::VARCHAR::DECIMAL(30, 2) - list_sum([
    100 * coalesce(charge, 0)::VARCHAR::DECIMAL(30, 2)
    FOR charge IN [fare, extra, tip_amount, tolls_amount, congestion_surcharge, cbd_congestion_fee]
  ]) AS gap
  FROM trips
)
SELECT taxi_type, vendor_id,
       CASE WHEN total_amount IS NULL THEN 'no_total'
            WHEN gap = 0 THEN 'balanced'
            WHEN gap + 100 * congestion_surcharge::VARCHAR::DECIMAL(30, 2) = 0 THEN 'surcharge_left_out'
            WHEN gap > 0 THEN 'over'
            ELSE 'under' END AS verdict,
       count(*) AS trip_count, CAST(sum(gap) AS BIGINT) AS gap_cents
FROM gaps
GROUP BY ALL
