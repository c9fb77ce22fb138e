-- publish_current_catalog: every title with the values and lists of its newest row.
WITH {catalog_tables},
valid AS (
  SELECT * FROM (SELECT DISTINCT * FROM staged WHERE show_id IS NOT NULL)
  WHERE lower(show_id) IN (SELECT lower(show_id) FROM (SELECT DISTINCT * FROM staged WHERE show_id IS NOT NULL)
                           GROUP BY 1 HAVING count(*) = 1)
),
feed AS (SELECT * FROM ({newest_feed_rows_cleaned}) WHERE show_id IS NOT NULL),
rows AS (
  SELECT show_id, title, type, release_year, rating, duration, date_added, description,
         director, country, listed_in, version_at FROM feed
  UNION ALL
  SELECT show_id, title, type, release_year, rating, duration, date_added, description,
         director, country, listed_in, NULL FROM valid WHERE show_id NOT IN (SELECT show_id FROM feed)
),
pieces AS (
  SELECT * FROM (SELECT 'director' AS kind, show_id, trim(unnest(string_split(director, ',')), ' ') AS name
                 FROM rows WHERE director <> '') WHERE name <> ''
  UNION ALL SELECT 'country', show_id, trim(unnest(string_split(country, ',')), ' ') FROM rows WHERE country <> ''
  UNION ALL SELECT 'listed_in', show_id, trim(unnest(string_split(listed_in, ',')), ' ') FROM rows WHERE listed_in <> ''
),
spelt AS (SELECT kind, FOLDKEY(name) AS fold, min(name) AS name FROM pieces GROUP BY ALL),
lists AS (
  SELECT p.show_id, p.kind, list_sort(list(DISTINCT s.name)) AS names
  FROM (SELECT DISTINCT kind, show_id, FOLDKEY(name) AS fold FROM pieces) p JOIN spelt s USING (kind, fold) GROUP BY ALL
),
served AS (SELECT show_id, kind, CASE WHEN names = [''] THEN []::VARCHAR[] ELSE names END AS names FROM lists)
SELECT r.show_id, title, type, release_year, rating, duration, date_added, description,
       coalesce(d.names, []) AS directors, coalesce(c.names, []) AS countries, coalesce(l.names, []) AS categories, version_at
FROM rows r
LEFT JOIN served d ON d.show_id = r.show_id AND d.kind = 'director'
LEFT JOIN served c ON c.show_id = r.show_id AND c.kind = 'country'
LEFT JOIN served l ON l.show_id = r.show_id AND l.kind = 'listed_in'
