-- integer_arithmetic: number of tokens the peel emits per director list.
WITH cleaned AS ({cleaned})
SELECT show_id, CAST(length(director) - length(replace(director, ',', '')) + 1
                     - CASE WHEN suffix(director, ',') THEN 1 ELSE 0 END AS INTEGER) AS levels
FROM cleaned WHERE director IS NOT NULL AND director <> ''
