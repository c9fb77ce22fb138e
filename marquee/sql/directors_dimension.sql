-- dim_directors
WITH {catalog_tables}
SELECT id, name FROM directors
