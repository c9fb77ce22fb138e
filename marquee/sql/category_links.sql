-- bridge_categories
WITH {catalog_tables}
SELECT show_id, category_id FROM titles_categories
