WITH RECURSIVE walks (locationid, steps) AS (
  SELECT locationid, 0 FROM taxi_zones WHERE in_toll_zone
  UNION
  SELECT z.locationid, steps + 1
  FROM walks JOIN (SELECT locationid, unnest(neighbors) AS neighbor FROM taxi_zones) z ON neighbor = walks.locationid
  WHERE steps < (SELECT count(*) FROM taxi_zones)
), rings AS (
  SELECT locationid, min(steps) AS ring FROM taxi_zones LEFT JOIN walks USING (locationid) GROUP BY locationid
)
SELECT ring, count(DISTINCT locationid) AS location_count, count(*) FILTER (first_quarter_of = 2024) AS dropoffs_2024,
       count(*) FILTER (first_quarter_of = 2025) AS dropoffs_2025,
       100 * (dropoffs_2025 - dropoffs_2024) / nullif(dropoffs_2024, 0) AS change_pct
FROM rings LEFT JOIN clean ON dropoff_loc = locationid
GROUP BY ring
