-- filter_nonempty_list: rows whose director list is neither null nor ''.
WITH cleaned AS ({cleaned})
SELECT show_id, director FROM cleaned WHERE director IS NOT NULL AND director <> ''
