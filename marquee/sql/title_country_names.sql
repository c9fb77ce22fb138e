-- distinct_pairs
WITH {catalog_tables}
SELECT DISTINCT p.show_id, d.name AS country FROM countries_pieces p JOIN countries d ON FOLDKEY(p.name) = d.k
