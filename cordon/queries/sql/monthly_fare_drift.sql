WITH files AS (
  SELECT source_file, lag(source_file) OVER by_name AS previous_file,
         count(*) AS fare_count, lag(count(*)) OVER by_name AS previous_count
  FROM trips
  WHERE fare IS NOT NULL
  GROUP BY taxi_type, source_file
  WINDOW by_name AS (PARTITION BY taxi_type ORDER BY source_file)
), distances AS (
  SELECT f.*, abs(count(*) FILTER (t.source_file = f.source_file) OVER up_to / fare_count
                  - count(*) FILTER (t.source_file = previous_file) OVER up_to / previous_count) AS distance
  FROM files f JOIN trips t ON t.source_file IN (f.source_file, previous_file)
  WHERE previous_file IS NOT NULL AND fare IS NOT NULL
  WINDOW up_to AS (PARTITION BY f.source_file ORDER BY fare)
)
SELECT source_file, previous_file, fare_count, max(distance) AS ks_distance FROM distances GROUP BY ALL
