-- Tables that the other statements build on.
WITH trips AS (
  SELECT pickup_time, dropoff_time, pulocationid AS pickup_loc, dolocationid AS dropoff_loc, trip_distance,
         fare_amount AS fare, total_amount, congestion_surcharge, vendorid AS vendor_id, taxi_type,
         source_file, extra, tip_amount, tolls_amount, cbd_congestion_fee, ratecodeid, payment_type,
         CAST(pickup_time AS DATE) AS pickup_date,
         CAST(date_trunc('month', pickup_time) AS DATE) AS pickup_month,
         CAST(regexp_extract(source_file, '\d{4}-\d{2}') || '-01' AS DATE) AS file_month,
         CASE WHEN month(pickup_time) <= 3 THEN year(pickup_time) END AS first_quarter_of
  FROM (
    SELECT *, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time, 'yellow' AS taxi_type
    FROM yellow_trips
    UNION ALL BY NAME
    SELECT *, lpep_pickup_datetime AS pickup_time, lpep_dropoff_datetime AS dropoff_time, 'green' AS taxi_type
    FROM green_trips
  )
), classified AS (
  SELECT *,
         (epoch_us(dropoff_time) - epoch_us(pickup_time)) / 1e6 AS seconds,
         seconds / 60 AS duration_minutes,
         if(seconds = 0, 0, trip_distance / (seconds / 3600)) AS speed_mph,
         CASE WHEN speed_mph > 65 THEN 'Impossible Speed'
              WHEN seconds < 60 THEN 'Short Duration'
              WHEN trip_distance = 0 AND fare > 0 THEN 'Stationary Ride'
              WHEN fare > 1000 THEN 'High Fare' END AS fraud_reason,
         CAST(fraud_reason IS NOT NULL AS INTEGER) AS is_fraud
  FROM trips
), clean AS (
  SELECT * FROM classified WHERE fraud_reason IS NULL
), listed_zone AS (
  SELECT * FROM clean
  WHERE list_has_any(
    [pickup_loc, dropoff_loc],
    -- Locations in which the toll is due.
    [4, 24, 79, 107, 113, 114, 137, 140, 141, 142, 143, 144, 148, 151, 161, 162, 163,
     164, 170, 186, 229, 230, 231, 233, 236, 237, 238, 239, 246, 249, 261, 262, 263]
  )
), placed AS (
  SELECT clean.*, p.in_toll_zone AS pickup_in_zone, d.in_toll_zone AS dropoff_in_zone
  FROM clean
  LEFT JOIN taxi_zones p ON p.locationid = pickup_loc
  LEFT JOIN taxi_zones d ON d.locationid = dropoff_loc
), tolled AS (
  SELECT * FROM placed WHERE pickup_in_zone OR dropoff_in_zone
), series AS (
  SELECT *, json_extract(body, '$.daily.time[*]') AS days, json_extract(body, '$.daily.precipitation_sum[*]') AS amounts
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM weather_responses)
), judged AS (
  SELECT *,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
              WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
              WHEN json_type(body, '$.daily.time') IS DISTINCT FROM 'ARRAY'
                OR json_type(body, '$.daily.precipitation_sum') IS DISTINCT FROM 'ARRAY' THEN 'missing_series'
              WHEN len(days) <> len(amounts) THEN 'uneven_series'
              WHEN len([d FOR d IN days IF strftime(TRY_CAST(d ->> '$' AS DATE), '%Y-%m-%d') = (d ->> '$')]) < len(days)
                OR len([a FOR a IN amounts IF json_type(a) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')]) > 0
                THEN 'bad_value'
              ELSE 'usable' END AS verdict
  FROM series
), readings AS (
  SELECT response_id, site, request_year, fetched_at, newest,
         CAST(generate_subscripts(days, 1) - 1 AS INTEGER) AS pos,
         CAST(unnest(days) ->> '$' AS DATE) AS date,
         CAST(unnest(amounts) ->> '$' AS DOUBLE) AS precipitation
  FROM (
    SELECT *, (fetched_at, response_id) = max((fetched_at, response_id)) OVER (PARTITION BY site, request_year)
                AS newest
    FROM judged WHERE verdict = 'usable'
  )
), site_rain AS (
  SELECT site, date, precipitation FROM readings WHERE newest AND request_year = 2025
), rain AS (
  SELECT date, precipitation FROM site_rain WHERE site = 'central'
)
