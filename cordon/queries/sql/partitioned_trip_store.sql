SELECT taxi_type, CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
       count(*) AS trip_count, count(fraud_reason) AS flagged_trips,
       count(*) FILTER (file_month > pickup_month) AS late_trips,
       count(*) FILTER (file_month < pickup_month) AS early_trips,
       count(DISTINCT source_file) AS file_count
FROM classified
GROUP BY ALL
