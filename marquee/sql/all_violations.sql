-- validate_catalog: every key, required-value, reference and type violation.
WITH {catalog_tables}
{catalog_violations}
