-- full_refresh: rows and violations per built table, and whether the refresh publishes.
WITH {catalog_tables},
violations AS ({catalog_violations}),
sizes AS (
  SELECT 'staged' AS table_name, count(*) AS rows FROM staged
  UNION ALL SELECT 'titles', count(*) FROM staged
  UNION ALL SELECT 'directors', count(*) FROM directors
  UNION ALL SELECT 'countries', count(*) FROM countries
  UNION ALL SELECT 'categories', count(*) FROM categories
  UNION ALL SELECT 'titles_directors', count(*) FROM titles_directors
  UNION ALL SELECT 'titles_countries', count(*) FROM titles_countries
  UNION ALL SELECT 'titles_categories', count(*) FROM titles_categories
),
per_table AS (
  SELECT s.table_name, CAST(s.rows AS BIGINT) AS rows,
         CAST((SELECT count(*) FROM violations v WHERE v.table_name = s.table_name) AS BIGINT) AS violations
  FROM sizes s
)
SELECT table_name, rows, violations, (SELECT sum(violations) FROM per_table) = 0 AS published FROM per_table
