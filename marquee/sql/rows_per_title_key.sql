-- group_by_key: rows per exact key with the smallest of their titles.
WITH cleaned AS ({cleaned})
SELECT show_id, min(title) AS title, CAST(count(*) AS BIGINT) AS rows FROM cleaned GROUP BY show_id
