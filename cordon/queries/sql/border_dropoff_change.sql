SELECT locationid, zone_name, count(*) FILTER (first_quarter_of = 2024) AS dropoffs_2024,
       count(*) FILTER (first_quarter_of = 2025) AS dropoffs_2025,
       100 * (dropoffs_2025 - dropoffs_2024) / nullif(dropoffs_2024, 0) AS change_pct
FROM taxi_zones LEFT JOIN clean ON dropoff_loc = locationid
WHERE NOT in_toll_zone AND list_has_any(neighbors, (SELECT list(locationid) FROM taxi_zones WHERE in_toll_zone))
GROUP BY locationid, zone_name
