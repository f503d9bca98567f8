WITH scenarios AS (
  SELECT * FROM (VALUES (1), (5), (10)) a (min_rain), (VALUES (25), (50), (100)) b (raise_pct),
                (VALUES (20), (50), (100)) c (elasticity_pct)
), paying AS (
  SELECT congestion_surcharge AS surcharge, total_amount AS total,
         (SELECT max(precipitation) FROM rain WHERE date = pickup_date) AS millimetres
  FROM listed_zone WHERE year(pickup_date) = 2025 AND congestion_surcharge > 0 AND total_amount > 0
), priced AS (
  SELECT *, if(millimetres >= min_rain, surcharge * raise_pct / 100, 0) AS rise,
         pow(total / (total + rise), elasticity_pct / 100) AS weight
  FROM scenarios LEFT JOIN paying ON true
)
SELECT min_rain, raise_pct, elasticity_pct, count(total) AS base_trips, coalesce(sum(surcharge), 0) AS base_revenue,
       count(*) FILTER (millimetres >= min_rain) AS wet_trips, coalesce(sum(weight), 0) AS expected_trips,
       coalesce(sum(weight * (surcharge + rise)), 0) AS expected_revenue
FROM priced
GROUP BY ALL
