-- Every violation of the tables built from the export, as (check, table_name, column_name,
-- key_value, value); a part used after {catalog_tables}.
SELECT DISTINCT * FROM (
  SELECT 'unique' AS "check", table_name, column_name, key_value, CAST(NULL AS VARCHAR) AS value
  FROM (
    SELECT 'titles' AS table_name, 'show_id' AS column_name, min(show_id) AS key_value
    FROM staged WHERE show_id IS NOT NULL GROUP BY FOLDKEY(show_id) HAVING count(*) > 1
    UNION ALL SELECT 'directors', 'name', min(name) FROM directors GROUP BY k HAVING count(*) > 1
    UNION ALL SELECT 'countries', 'name', min(name) FROM countries GROUP BY k HAVING count(*) > 1
    UNION ALL SELECT 'categories', 'name', min(name) FROM categories GROUP BY k HAVING count(*) > 1
  )
  UNION ALL
  SELECT 'not_null', 'titles', 'show_id', show_id, NULL FROM staged WHERE show_id IS NULL
  UNION ALL SELECT 'not_null', 'titles', 'title', show_id, NULL FROM staged WHERE title IS NULL
  UNION ALL SELECT 'not_null', 'directors', 'name', CAST(id AS VARCHAR), NULL FROM directors WHERE name IS NULL
  UNION ALL SELECT 'not_null', 'countries', 'name', CAST(id AS VARCHAR), NULL FROM countries WHERE name IS NULL
  UNION ALL SELECT 'not_null', 'categories', 'name', CAST(id AS VARCHAR), NULL FROM categories WHERE name IS NULL
  UNION ALL
  SELECT 'foreign_key', 'titles_directors', 'show_id', show_id || ',' || director_id, NULL
    FROM titles_directors WHERE show_id NOT IN (SELECT show_id FROM staged WHERE show_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'titles_directors', 'director_id', show_id || ',' || director_id, NULL
    FROM titles_directors WHERE director_id NOT IN (SELECT id FROM directors)
  UNION ALL SELECT 'foreign_key', 'titles_countries', 'show_id', show_id || ',' || country_id, NULL
    FROM titles_countries WHERE show_id NOT IN (SELECT show_id FROM staged WHERE show_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'titles_countries', 'country_id', show_id || ',' || country_id, NULL
    FROM titles_countries WHERE country_id NOT IN (SELECT id FROM countries)
  UNION ALL SELECT 'foreign_key', 'titles_categories', 'show_id', show_id || ',' || category_id, NULL
    FROM titles_categories WHERE show_id NOT IN (SELECT show_id FROM staged WHERE show_id IS NOT NULL)
  UNION ALL SELECT 'foreign_key', 'titles_categories', 'category_id', show_id || ',' || category_id, NULL
    FROM titles_categories WHERE category_id NOT IN (SELECT id FROM categories)
  UNION ALL
  SELECT 'type', 'staged', column_name, key_value, value FROM ({staged_type_violations})
  UNION ALL SELECT 'type', 'directors', 'name', CAST(id AS VARCHAR), name FROM directors WHERE length(name) > 255
  UNION ALL SELECT 'type', 'countries', 'name', CAST(id AS VARCHAR), name FROM countries WHERE length(name) > 100
  UNION ALL SELECT 'type', 'categories', 'name', CAST(id AS VARCHAR), name FROM categories WHERE length(name) > 100
)
