SELECT site, date, precipitation, if(precipitation IS NULL, NULL, readings.response_id) AS response_id
FROM readings
QUALIFY 1 = row_number() OVER (
  PARTITION BY site, date ORDER BY precipitation IS NULL, fetched_at DESC, readings.response_id DESC, pos DESC
)
