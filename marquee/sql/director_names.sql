-- distinct_names
WITH {catalog_tables}
SELECT name FROM directors
