-- Published members plus names first seen in the newest feed versions, numbered after
-- the largest id of their dimension.
WITH known AS (SELECT DISTINCT ON (dimension, member_id) dimension, member_id, name FROM known_members),
feed AS ({newest_feed_rows_cleaned}),
pieces AS (
  SELECT 'directors' AS dimension, name FROM (
    SELECT trim(unnest(string_split(director, ',')), ' ') AS name FROM feed
    WHERE director IS NOT NULL AND director <> '') WHERE name <> ''
  UNION ALL SELECT 'countries', trim(unnest(string_split(country, ',')), ' ') FROM feed
    WHERE country IS NOT NULL AND country <> ''
  UNION ALL SELECT 'categories', trim(unnest(string_split(listed_in, ',')), ' ') FROM feed
    WHERE listed_in IS NOT NULL AND listed_in <> ''
),
fresh AS (
  SELECT dimension, min(name) AS name FROM (SELECT DISTINCT dimension, name FROM pieces) p
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.dimension = p.dimension AND FOLDKEY(k.name) = FOLDKEY(p.name))
  GROUP BY dimension, FOLDKEY(name)
),
tops AS (SELECT dimension, max(member_id) AS top FROM known GROUP BY dimension)
SELECT dimension, member_id, name FROM known
UNION ALL
SELECT f.dimension,
       CAST(coalesce(t.top, 0) + row_number() OVER (PARTITION BY f.dimension ORDER BY f.name) AS BIGINT),
       f.name
FROM fresh f LEFT JOIN tops t ON f.dimension = t.dimension
