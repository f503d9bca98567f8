SELECT dropoff_loc, CAST(year(pickup_date) AS INTEGER) AS year, count(*) AS dropoff_count
FROM clean
WHERE dropoff_loc IN (142, 143, 238, 239)
GROUP BY ALL
