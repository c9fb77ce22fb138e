-- For each title the ten others that share most directors, actors and categories.
WITH {catalog_tables}, {catalog_rows}, {catalog_names},
pairs AS (
  SELECT a.show_id, b.show_id AS similar_id, count(*) FILTER (a.dimension = 'directors') AS shared_directors,
         count(*) FILTER (a.dimension = 'actors') AS shared_actors,
         count(*) FILTER (a.dimension = 'categories') AS shared_categories, count(*) AS shared
  FROM names a JOIN names b ON a.dimension = b.dimension AND a.name = b.name AND a.show_id <> b.show_id
  WHERE a.dimension <> 'countries' GROUP BY ALL
)
SELECT show_id, row_number() OVER (PARTITION BY show_id ORDER BY shared DESC, similar_id) AS rank, similar_id,
       shared_directors, shared_actors, shared_categories, shared
FROM pairs QUALIFY rank <= 10
