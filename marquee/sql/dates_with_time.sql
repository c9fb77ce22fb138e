-- timestamp_to_date: dates delivered with a time of day, the time dropped.
WITH cleaned AS ({cleaned}),
parsed AS (
  SELECT show_id, date_added AS date_text,
         CAST(try_strptime(trim(date_added, ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS DATE) AS day
  FROM cleaned
)
SELECT * FROM parsed WHERE day IS NOT NULL
