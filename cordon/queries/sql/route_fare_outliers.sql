WITH priced AS (
  SELECT *, CAST(100 * fare::VARCHAR::DECIMAL(30, 2) AS BIGINT) AS cents FROM clean WHERE fare > 0
), routes AS (
  SELECT pickup_loc, dropoff_loc, list(cents ORDER BY cents) AS fares,
         fares[CAST(ceil(count(*) / 4) AS BIGINT)] AS q1, fares[CAST(ceil(3 * count(*) / 4) AS BIGINT)] AS q3
  FROM priced
  GROUP BY pickup_loc, dropoff_loc
  HAVING count(*) >= 8
)
SELECT taxi_type, vendor_id, pickup_time, pickup_loc, dropoff_loc, fare, q3 + 3 * (q3 - q1) AS fence_cents
FROM priced JOIN routes USING (pickup_loc, dropoff_loc)
WHERE cents > fence_cents
