SELECT taxi_type, vendor_id, pickup_month, count(*) AS outside_trips,
       count(*) FILTER (congestion_surcharge > 0) AS charged_trips, 100 * charged_trips / outside_trips AS charged_pct,
       coalesce(sum(congestion_surcharge) FILTER (congestion_surcharge > 0), 0) AS overcollected
FROM placed
WHERE NOT pickup_in_zone AND NOT dropoff_in_zone
GROUP BY taxi_type, vendor_id, pickup_month
