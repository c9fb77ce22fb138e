-- assemble_catalog
WITH {catalog_tables},
{catalog_rows}
SELECT * FROM catalog
