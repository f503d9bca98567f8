WITH days AS (
  SELECT vendor_id, pickup_date AS date, count(*) AS n, count(*) FILTER (congestion_surcharge > 0) AS paid
  FROM tolled
  WHERE vendor_id IS NOT NULL AND pickup_time IS NOT NULL
  GROUP BY ALL
)
SELECT d.vendor_id, d.date, d.n AS zone_trips, 100 * d.paid / d.n AS compliance_rate,
       100 * sum(b.paid) / sum(b.n) AS baseline_rate,
       (d.n >= 5 AND (4 * d.paid + d.n) * sum(b.n) < 4 * sum(b.paid) * d.n) IS TRUE AS alert
FROM days d LEFT JOIN days b ON b.vendor_id = d.vendor_id AND d.date - b.date BETWEEN 1 AND 28
GROUP BY d.vendor_id, d.date, d.n, d.paid
