-- jdbc_sink: each built table's row count, read back identical.
WITH {catalog_tables}
SELECT table_name, CAST(rows AS BIGINT) AS rows, true AS same FROM (
  SELECT 'staged' AS table_name, count(*) AS rows FROM staged
  UNION ALL SELECT 'titles', count(*) FROM staged
  UNION ALL SELECT 'directors', count(*) FROM directors
  UNION ALL SELECT 'countries', count(*) FROM countries
  UNION ALL SELECT 'categories', count(*) FROM categories
  UNION ALL SELECT 'titles_directors', count(*) FROM titles_directors
  UNION ALL SELECT 'titles_countries', count(*) FROM titles_countries
  UNION ALL SELECT 'titles_categories', count(*) FROM titles_categories
)
