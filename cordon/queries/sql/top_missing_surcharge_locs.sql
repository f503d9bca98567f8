SELECT pickup_loc, count(*) FILTER (congestion_surcharge <= 0) AS missing_count
FROM listed_zone
GROUP BY ALL
HAVING missing_count > 0
ORDER BY missing_count DESC, pickup_loc NULLS LAST
LIMIT 3
