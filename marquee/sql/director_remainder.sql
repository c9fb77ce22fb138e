-- case_when: text after the first comma, or ''.
WITH cleaned AS ({cleaned})
SELECT show_id, CASE WHEN strpos(director, ',') > 0 THEN substring(director, strpos(director, ',') + 1)
                     ELSE '' END AS remainder
FROM cleaned WHERE director IS NOT NULL
