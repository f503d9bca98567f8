WITH sorted_out AS (
  SELECT taxi_type, pickup_month, (congestion_surcharge > 0) IS TRUE AS paid,
         CASE WHEN row_number() OVER same_trip > 1 THEN 'repeat'
              WHEN total_amount < 0 THEN 'refund'
              WHEN congestion_surcharge IS NULL THEN 'unknown'
              ELSE 'ride' END AS kind
  FROM tolled
  WINDOW same_trip AS (
    PARTITION BY pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare, total_amount,
                 congestion_surcharge, vendor_id, taxi_type
  )
)
SELECT taxi_type, pickup_month, count(*) AS zone_trips, 100 * avg(paid::INTEGER) AS reported_rate,
       count(*) FILTER (kind = 'repeat') AS repeated_rows, count(*) FILTER (kind = 'refund') AS refund_rows,
       count(*) FILTER (kind = 'unknown') AS unknown_rows, count(*) FILTER (kind = 'ride') AS rides,
       100 * avg(paid::INTEGER) FILTER (kind = 'ride') AS adjusted_rate
FROM sorted_out
GROUP BY taxi_type, pickup_month
