SELECT pickup_date AS date, taxi_type, count(*) AS zone_trips,
       count(*) FILTER (congestion_surcharge > 0) AS compliant_trips,
       100 * compliant_trips / zone_trips AS compliance_rate
FROM tolled
WHERE pickup_time IS NOT NULL
GROUP BY pickup_date, taxi_type
