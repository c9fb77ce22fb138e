-- title_search with the empty term: every staged row's key and title.
WITH cleaned AS ({cleaned})
SELECT show_id, title FROM cleaned
