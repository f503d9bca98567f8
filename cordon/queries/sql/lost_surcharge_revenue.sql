SELECT taxi_type, pickup_month, coalesce(sum(congestion_surcharge), 0) AS collected,
       first(congestion_surcharge ORDER BY frequency DESC, congestion_surcharge) FILTER (congestion_surcharge > 0)
         AS going_rate,
       count(*) FILTER (congestion_surcharge = 0) AS unpaid_trips,
       count(*) FILTER (congestion_surcharge IS NULL) AS unknown_trips,
       going_rate * unpaid_trips AS lost_low, going_rate * (unpaid_trips + unknown_trips) AS lost_high
FROM (SELECT *, count(*) OVER (PARTITION BY taxi_type, pickup_month, congestion_surcharge) AS frequency FROM tolled)
WHERE pickup_time IS NOT NULL AND coalesce(congestion_surcharge, 0) >= 0
GROUP BY taxi_type, pickup_month
