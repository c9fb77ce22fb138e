-- dim_countries
WITH {catalog_tables}
SELECT id, name FROM countries
