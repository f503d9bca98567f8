SELECT CAST(cell // 24 AS INTEGER) AS dow, CAST(cell % 24 AS INTEGER) AS hour,
       count(speed_mph) FILTER (first_quarter_of = 2024) AS trips_2024,
       count(speed_mph) FILTER (first_quarter_of = 2025) AS trips_2025,
       avg(speed_mph) FILTER (first_quarter_of = 2024) AS avg_speed_2024,
       avg(speed_mph) FILTER (first_quarter_of = 2025) AS avg_speed_2025
FROM range(168) week(cell)
LEFT JOIN (FROM placed WHERE pickup_in_zone AND dropoff_in_zone)
  ON cell = 24 * dayofweek(pickup_date) + hour(pickup_time)
GROUP BY cell
