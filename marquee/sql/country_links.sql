-- bridge_countries
WITH {catalog_tables}
SELECT show_id, country_id FROM titles_countries
