SELECT count(*) AS total_zone_trips,
       CAST(sum(if(congestion_surcharge > 0, 1, 0)) AS BIGINT) AS compliant_trips,
       100 * compliant_trips / total_zone_trips AS compliance_rate
FROM listed_zone
