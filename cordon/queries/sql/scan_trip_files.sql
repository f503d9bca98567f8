SELECT source_file, taxi_type AS service, CAST(year(file_month) AS INTEGER) AS file_year, count(*) AS row_count,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup, count(DISTINCT pickup_loc) AS pickup_locations
FROM trips
WHERE year(file_month) BETWEEN 2023 AND 2025
GROUP BY ALL
