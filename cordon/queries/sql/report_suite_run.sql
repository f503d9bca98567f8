WITH audited AS (
  SELECT *, total_amount - fare - congestion_surcharge AS rest FROM clean WHERE contains(source_file, '2025')
), audited_zone AS (
  SELECT *, if(congestion_surcharge > 0, 1, 0) AS paid FROM listed_zone WHERE contains(source_file, '2025')
), report_rows (report, keys, measures, amounts) AS (
  SELECT 'leakage_stats', []::VARCHAR[], ['total_zone_trips', 'compliant_trips', 'compliance_rate'],
         [count(*), sum(paid), 100 * avg(paid)]::DOUBLE[]
  FROM audited_zone
  UNION ALL (
    SELECT 'top_missing_surcharge_locs', [pickup_loc]::VARCHAR[], ['missing_count'], [count(*)]
    FROM audited_zone WHERE congestion_surcharge <= 0
    GROUP BY pickup_loc ORDER BY count(*) DESC, pickup_loc NULLS LAST LIMIT 3
  )
  UNION ALL
  SELECT 'yearly_comparison', [first_quarter_of::VARCHAR, month(pickup_date)::VARCHAR, taxi_type], ['trip_count'],
         [count(*)]
  FROM audited WHERE first_quarter_of IN (2024, 2025) GROUP BY ALL
  UNION ALL
  SELECT 'border_stats', [dropoff_loc, year(pickup_date)]::VARCHAR[], ['dropoff_count'], [count(*)]
  FROM audited WHERE dropoff_loc IN (142, 143, 238, 239) GROUP BY ALL
  UNION ALL
  SELECT 'velocity_heatmap', [dayofweek(pickup_date), hour(pickup_time)]::VARCHAR[], ['avg_speed'], [avg(speed_mph)]
  FROM audited GROUP BY ALL
  UNION ALL
  SELECT 'tip_stats', [month(pickup_date)]::VARCHAR[], ['avg_surcharge', 'avg_fare', 'tip_pct'],
         [avg(congestion_surcharge), avg(fare), avg(if(total_amount > 0, 100 * rest / nullif(fare, 0), 0))]
  FROM audited GROUP BY ALL
)
SELECT report, coalesce(array_to_string([coalesce(k, 'null') FOR k IN keys], '|'), '') AS row_key,
       unnest(measures) AS measure, unnest(amounts) AS value
FROM report_rows
