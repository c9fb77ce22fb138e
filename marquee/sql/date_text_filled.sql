-- fill_null_string: date text with missing values as ''.
WITH cleaned AS ({cleaned})
SELECT show_id, coalesce(date_added, '') AS date_text FROM cleaned
