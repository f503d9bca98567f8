WITH routes AS (
  SELECT pickup_in_zone AS inside, count(speed_mph) FILTER (first_quarter_of = 2024) AS weight,
         avg(speed_mph) FILTER (first_quarter_of = 2025) - avg(speed_mph) FILTER (first_quarter_of = 2024) AS change
  FROM placed
  WHERE pickup_in_zone = dropoff_in_zone
  GROUP BY pickup_loc, dropoff_loc, pickup_in_zone
  HAVING change IS NOT NULL
)
SELECT count(*) FILTER (inside) AS zone_routes, count(*) FILTER (NOT inside) AS control_routes,
       sum(weight * change) FILTER (inside) / sum(weight) FILTER (inside) AS zone_change_mph,
       sum(weight * change) FILTER (NOT inside) / sum(weight) FILTER (NOT inside) AS control_change_mph,
       zone_change_mph - control_change_mph AS effect_mph
FROM routes
