SELECT source_file, delivered_at, count(*) AS trip_count, count(*) FILTER (congestion_surcharge > 0) AS paid_trips,
       sum(total_amount) AS total_sum
FROM (FROM yellow_redeliveries UNION ALL BY NAME FROM yellow_trips)
GROUP BY source_file, delivered_at
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC NULLS LAST) = 1
