SELECT response_id, verdict,
       CAST(CASE WHEN verdict = 'usable' THEN len(days) END AS INTEGER) AS day_count,
       CAST(CASE WHEN verdict = 'usable' THEN len([a FOR a IN amounts IF (a ->> '$') IS NULL]) END AS INTEGER)
         AS null_readings
FROM judged
