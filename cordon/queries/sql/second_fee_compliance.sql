WITH payments AS (
  SELECT *,
         if(cbd_congestion_fee IS NULL, 'unknown', if(cbd_congestion_fee > 0, 'paid', 'unpaid')) AS fee_status,
         if(congestion_surcharge IS NULL, 'unknown', if(congestion_surcharge > 0, 'paid', 'unpaid'))
           AS surcharge_status,
         avg(if(cbd_congestion_fee > 0, 100, 0)) OVER (PARTITION BY taxi_type, pickup_month) AS fee_compliance_rate
  FROM tolled WHERE pickup_date >= '2025-01-01'
)
SELECT taxi_type, pickup_month, fee_status, surcharge_status, count(*) AS trip_count,
       sum(cbd_congestion_fee) AS fee_sum, fee_compliance_rate
FROM payments
GROUP BY ALL
