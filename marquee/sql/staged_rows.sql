-- stage_overwrite: the staged table after two full writes, i.e. the staged rows once.
WITH {catalog_tables}
SELECT * FROM staged
