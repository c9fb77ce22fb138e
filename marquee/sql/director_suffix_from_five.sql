-- substring_from: director text from character 5 on.
WITH cleaned AS ({cleaned})
SELECT show_id, substring(director, 5) AS rest FROM cleaned
