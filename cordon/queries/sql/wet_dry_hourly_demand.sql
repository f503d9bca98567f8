WITH days AS (
  SELECT date, CASE WHEN max(precipitation) >= 10 THEN 'heavy' WHEN max(precipitation) > 0 THEN 'light' ELSE 'dry' END
           AS rain_band
  FROM rain
  WHERE precipitation IS NOT NULL AND date IN (SELECT pickup_date FROM clean)
  GROUP BY date
)
SELECT rain_band, CAST(hour(pickup_time) AS INTEGER) AS hour, day_count, count(*) / day_count AS trips_per_day,
       avg(speed_mph) AS avg_speed
FROM clean JOIN (SELECT *, count(*) OVER (PARTITION BY rain_band) AS day_count FROM days) ON date = pickup_date
GROUP BY rain_band, hour(pickup_time), day_count
