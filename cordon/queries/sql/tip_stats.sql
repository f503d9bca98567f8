WITH shares AS (
  SELECT *, total_amount - fare - congestion_surcharge AS rest,
         if(total_amount > 0, 100 * rest / nullif(fare, 0), 0) AS implied_tip
  FROM clean
)
SELECT CAST(month(pickup_date) AS INTEGER) AS month, avg(congestion_surcharge) AS avg_surcharge, avg(fare) AS avg_fare,
       avg(implied_tip) AS tip_pct
FROM shares
GROUP BY ALL
