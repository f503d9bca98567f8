WITH paired AS (
  SELECT taxi_type, pickup_month, total_amount,
         count(*) OVER (PARTITION BY ride, abs(total_amount), nth) = 2 AS matched
  FROM (
    SELECT *, (taxi_type, vendor_id, pickup_time, dropoff_time, pickup_loc, dropoff_loc) AS ride,
           row_number() OVER (PARTITION BY ride, total_amount) AS nth
    FROM trips WHERE total_amount <> 0
  )
)
SELECT taxi_type, pickup_month, count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS refunds,
       count(*) FILTER (total_amount < 0 AND NOT matched) AS orphan_refunds,
       coalesce(sum(total_amount) FILTER (total_amount > 0 AND NOT matched), 0) AS net_total
FROM paired
GROUP BY ALL
