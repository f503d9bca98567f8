SELECT pickup_loc, dropoff_loc, p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_loc) AS pickup_share,
       median(duration_minutes) AS median_minutes
FROM clean
LEFT JOIN taxi_zones p ON p.locationid = pickup_loc
LEFT JOIN taxi_zones d ON d.locationid = dropoff_loc
WHERE pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL
GROUP BY pickup_loc, dropoff_loc, p.borough, d.borough
