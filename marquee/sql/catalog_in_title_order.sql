-- catalog_search with the empty term
WITH {catalog_tables},
{catalog_rows}
SELECT *, CAST(row_number() OVER (ORDER BY ORDERKEY(title) NULLS FIRST, show_id) AS INTEGER) AS rank FROM catalog
