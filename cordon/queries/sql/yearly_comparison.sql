SELECT CAST(first_quarter_of AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month, taxi_type,
       count(*) AS trip_count
FROM clean
WHERE first_quarter_of IN (2024, 2025)
GROUP BY ALL
