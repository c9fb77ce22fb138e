-- locate_delimiter: 1-based position of the first comma, 0 without one.
WITH cleaned AS ({cleaned})
SELECT show_id, CAST(strpos(director, ',') AS INTEGER) AS pos FROM cleaned
