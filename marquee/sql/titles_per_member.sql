-- member_title_counts: catalogue titles linked to each dimension member.
WITH {catalog_tables},
{catalog_rows},
links AS (
  SELECT 'directors' AS dimension, director_id AS id, show_id FROM titles_directors
  UNION ALL SELECT 'countries', country_id, show_id FROM titles_countries
  UNION ALL SELECT 'categories', category_id, show_id FROM titles_categories
),
used AS (SELECT dimension, id, count(*) AS titles FROM links WHERE show_id IN (SELECT show_id FROM catalog)
         GROUP BY dimension, id),
members AS (
  SELECT 'directors' AS dimension, id, name FROM directors
  UNION ALL SELECT 'countries', id, name FROM countries
  UNION ALL SELECT 'categories', id, name FROM categories
)
SELECT m.dimension, m.id, m.name, CAST(coalesce(u.titles, 0) AS BIGINT) AS titles
FROM members m LEFT JOIN used u ON m.dimension = u.dimension AND m.id = u.id
