WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT row_number() OVER () AS id, * FROM trips
), links AS (
  SELECT a.id AS one, b.id AS other
  FROM numbered a JOIN numbered b USING (taxi_type, vendor_id, pickup_loc, dropoff_loc, trip_distance, fare)
  WHERE a.id <> b.id
    AND abs(epoch_us(a.pickup_time) - epoch_us(b.pickup_time)) <= 60000000
    AND abs(epoch_us(a.dropoff_time) - epoch_us(b.dropoff_time)) <= 60000000
), reachable (id, reached) AS (
  SELECT one, one FROM links
  UNION
  SELECT id, other FROM reachable JOIN links ON one = reached
)
SELECT taxi_type, vendor_id, pickup_loc, dropoff_loc, trip_distance, fare,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup, count(*) AS row_count
FROM numbered JOIN (SELECT id, min(reached) AS root FROM reachable GROUP BY id) USING (id)
GROUP BY root, taxi_type, vendor_id, pickup_loc, dropoff_loc, trip_distance, fare
