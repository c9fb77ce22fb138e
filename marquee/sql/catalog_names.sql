-- Every name that a catalogue title lists, after {catalog_rows} (a list of CTEs ending in `names`).
cast_pieces AS (
  SELECT DISTINCT * FROM (SELECT show_id, trim(unnest(string_split(cast_list, ',')), ' ') AS name FROM staged) WHERE name <> ''
),
actors AS (SELECT FOLDKEY(name) AS k, min(name) AS name FROM cast_pieces GROUP BY 1),
names AS (
  SELECT DISTINCT * FROM (
    SELECT show_id, 'directors' AS dimension, unnest(directors) AS name FROM catalog
    UNION ALL SELECT show_id, 'countries', unnest(countries) FROM catalog
    UNION ALL SELECT show_id, 'categories', unnest(categories) FROM catalog
    UNION ALL SELECT p.show_id, 'actors', a.name FROM cast_pieces p JOIN actors a ON FOLDKEY(p.name) = a.k
              WHERE p.show_id IN (SELECT show_id FROM catalog)
  ) WHERE name <> ''
)
