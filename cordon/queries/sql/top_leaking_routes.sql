SELECT pickup_month,
       row_number() OVER (PARTITION BY pickup_month ORDER BY missing_count DESC, pickup_loc, dropoff_loc)::INTEGER
         AS route_rank,
       pickup_loc, dropoff_loc, zone_trips, missing_count
FROM (
  SELECT pickup_month, pickup_loc, dropoff_loc, count(*) AS zone_trips,
         count(*) FILTER (congestion_surcharge <= 0) AS missing_count
  FROM tolled
  WHERE pickup_time IS NOT NULL AND pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL
  GROUP BY ALL
)
WHERE missing_count > 0
QUALIFY route_rank <= 10
