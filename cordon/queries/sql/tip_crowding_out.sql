SELECT pickup_month, count(*) AS trip_count,
       avg(share) FILTER (congestion_surcharge > 0) AS tolled_tip_pct,
       avg(share) FILTER (congestion_surcharge <= 0) AS untolled_tip_pct,
       nullif(corr(congestion_surcharge, share), 'NaN') AS correlation
FROM (SELECT *, 100 * tip_amount / fare AS share FROM clean WHERE payment_type = 1 AND fare > 0)
WHERE pickup_time IS NOT NULL AND share IS NOT NULL AND congestion_surcharge IS NOT NULL
GROUP BY ALL
