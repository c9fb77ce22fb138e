-- check_foreign_keys: bridge rows whose title or member does not exist.
WITH {catalog_tables}
SELECT DISTINCT * FROM (
  SELECT 'titles_directors' AS table_name, 'titles' AS parent, show_id, director_id AS member_id
    FROM titles_directors WHERE show_id NOT IN (SELECT show_id FROM staged WHERE show_id IS NOT NULL)
  UNION ALL SELECT 'titles_directors', 'directors', show_id, director_id
    FROM titles_directors WHERE director_id NOT IN (SELECT id FROM directors)
  UNION ALL SELECT 'titles_countries', 'titles', show_id, country_id
    FROM titles_countries WHERE show_id NOT IN (SELECT show_id FROM staged WHERE show_id IS NOT NULL)
  UNION ALL SELECT 'titles_countries', 'countries', show_id, country_id
    FROM titles_countries WHERE country_id NOT IN (SELECT id FROM countries)
  UNION ALL SELECT 'titles_categories', 'titles', show_id, category_id
    FROM titles_categories WHERE show_id NOT IN (SELECT show_id FROM staged WHERE show_id IS NOT NULL)
  UNION ALL SELECT 'titles_categories', 'categories', show_id, category_id
    FROM titles_categories WHERE category_id NOT IN (SELECT id FROM categories)
)
