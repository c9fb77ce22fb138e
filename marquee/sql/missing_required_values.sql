-- check_not_null: titles without key or title, members without id or name.
WITH {catalog_tables}
SELECT DISTINCT * FROM (
  SELECT 'titles' AS table_name, 'show_id' AS column_name, show_id AS key_value FROM staged WHERE show_id IS NULL
  UNION ALL SELECT 'titles', 'title', show_id FROM staged WHERE title IS NULL
  UNION ALL SELECT 'directors', 'name', CAST(id AS VARCHAR) FROM directors WHERE name IS NULL
  UNION ALL SELECT 'countries', 'name', CAST(id AS VARCHAR) FROM countries WHERE name IS NULL
  UNION ALL SELECT 'categories', 'name', CAST(id AS VARCHAR) FROM categories WHERE name IS NULL
)
