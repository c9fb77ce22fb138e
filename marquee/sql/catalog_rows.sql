-- The assembled catalogue, after {catalog_tables} (a list of CTEs ending in `catalog`).
valid AS (
  SELECT * FROM (SELECT DISTINCT * FROM staged WHERE show_id IS NOT NULL)
  WHERE lower(show_id) IN (SELECT lower(show_id) FROM (SELECT DISTINCT * FROM staged WHERE show_id IS NOT NULL)
                           GROUP BY 1 HAVING count(*) = 1)
),
directors_lists AS (
  SELECT b.show_id, list_sort(list(d.name)) AS names FROM titles_directors b JOIN directors d ON b.director_id = d.id
  GROUP BY b.show_id
),
countries_lists AS (
  SELECT b.show_id, list_sort(list(d.name)) AS names FROM titles_countries b JOIN countries d ON b.country_id = d.id
  GROUP BY b.show_id
),
categories_lists AS (
  SELECT b.show_id, list_sort(list(d.name)) AS names FROM titles_categories b JOIN categories d ON b.category_id = d.id
  GROUP BY b.show_id
),
catalog AS (
  SELECT v.show_id, v.title, v.type, v.release_year, v.rating, v.duration, v.date_added, v.description,
         CASE WHEN dl.names IS NULL OR (len(dl.names) = 1 AND dl.names[1] = '') THEN []::VARCHAR[] ELSE dl.names END AS directors,
         CASE WHEN cl.names IS NULL OR (len(cl.names) = 1 AND cl.names[1] = '') THEN []::VARCHAR[] ELSE cl.names END AS countries,
         CASE WHEN gl.names IS NULL OR (len(gl.names) = 1 AND gl.names[1] = '') THEN []::VARCHAR[] ELSE gl.names END AS categories
  FROM valid v
  LEFT JOIN directors_lists dl ON v.show_id = dl.show_id
  LEFT JOIN countries_lists cl ON v.show_id = cl.show_id
  LEFT JOIN categories_lists gl ON v.show_id = gl.show_id
)
