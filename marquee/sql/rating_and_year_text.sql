-- stringify_or_dash: rating and year as display text, '-' for null or ''.
WITH cleaned AS ({cleaned})
SELECT show_id, coalesce(nullif(rating, ''), '-') AS rating,
       coalesce(CAST(release_year AS VARCHAR), '-') AS release_year
FROM cleaned
