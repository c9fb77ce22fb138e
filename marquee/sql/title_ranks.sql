-- order_by_title
WITH {catalog_tables},
{catalog_rows}
SELECT show_id, title, CAST(row_number() OVER (ORDER BY ORDERKEY(title) NULLS FIRST, show_id) AS INTEGER) AS rank FROM catalog
