WITH tried AS (
  SELECT max_speed, min_seconds, max_fare, congestion_surcharge, p.in_toll_zone OR d.in_toll_zone AS owes,
         (speed_mph > max_speed OR seconds < min_seconds OR trip_distance = 0 AND fare > 0 OR fare > max_fare) IS TRUE
           AS flagged
  FROM (SELECT *, unnest([250, 500, 1000]) AS max_fare
        FROM (SELECT *, unnest([30, 60, 120]) AS min_seconds FROM (SELECT unnest([55, 65, 80]) AS max_speed)))
  LEFT JOIN classified ON TRUE
  LEFT JOIN taxi_zones p ON p.locationid = pickup_loc
  LEFT JOIN taxi_zones d ON d.locationid = dropoff_loc
)
SELECT max_speed, min_seconds, max_fare, count(*) FILTER (flagged) AS flagged_trips,
       count(*) FILTER (owes AND NOT flagged) AS zone_trips,
       100 * count(*) FILTER (owes AND NOT flagged AND congestion_surcharge > 0) / nullif(zone_trips, 0)
         AS compliance_rate
FROM tried
GROUP BY max_speed, min_seconds, max_fare
