-- dim_categories
WITH {catalog_tables}
SELECT id, name FROM categories
