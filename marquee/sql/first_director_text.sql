-- first_token: text before the first comma of each director list.
WITH cleaned AS ({cleaned})
SELECT show_id, split_part(director, ',', 1) AS first FROM cleaned WHERE director IS NOT NULL
