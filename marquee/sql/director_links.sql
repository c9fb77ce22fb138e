-- bridge_directors
WITH {catalog_tables}
SELECT show_id, director_id FROM titles_directors
