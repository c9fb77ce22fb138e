-- lookup_join
WITH {catalog_tables}
SELECT p.show_id, p.name AS token, d.id AS category_id FROM categories_pieces p JOIN categories d ON FOLDKEY(p.name) = d.k
