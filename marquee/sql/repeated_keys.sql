-- check_unique: keys held by more than one row (names and keys ignoring case and accents).
WITH {catalog_tables}
SELECT 'titles' AS table_name, 'show_id' AS column_name, min(show_id) AS key_value,
       CAST(count(*) AS BIGINT) AS rows
FROM staged WHERE show_id IS NOT NULL GROUP BY FOLDKEY(show_id) HAVING count(*) > 1
UNION ALL SELECT 'directors', 'name', min(name), count(*) FROM directors GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'countries', 'name', min(name), count(*) FROM countries GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'categories', 'name', min(name), count(*) FROM categories GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'directors', 'id', CAST(id AS VARCHAR), count(*) FROM directors GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'countries', 'id', CAST(id AS VARCHAR), count(*) FROM countries GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'categories', 'id', CAST(id AS VARCHAR), count(*) FROM categories GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'titles_directors', 'show_id,director_id', show_id || ',' || director_id, count(*)
          FROM titles_directors GROUP BY show_id, director_id HAVING count(*) > 1
UNION ALL SELECT 'titles_countries', 'show_id,country_id', show_id || ',' || country_id, count(*)
          FROM titles_countries GROUP BY show_id, country_id HAVING count(*) > 1
UNION ALL SELECT 'titles_categories', 'show_id,category_id', show_id || ',' || category_id, count(*)
          FROM titles_categories GROUP BY show_id, category_id HAVING count(*) > 1
