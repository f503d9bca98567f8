SELECT taxi_type, count(*) FILTER (first_quarter_of = 2024) AS trips_2024,
       count(*) FILTER (first_quarter_of = 2025) AS trips_2025,
       100 * (trips_2025 - trips_2024) / nullif(trips_2024, 0) AS change_pct
FROM (SELECT unnest(['yellow', 'green']) AS taxi_type)
LEFT JOIN (FROM placed WHERE dropoff_in_zone AND pickup_loc IS NOT NULL AND pickup_in_zone IS NOT TRUE)
  USING (taxi_type)
GROUP BY taxi_type
