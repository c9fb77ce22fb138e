-- incremental_bridges: director links after the feed merge.
WITH {catalog_tables},
{catalog_rows},
feed AS (SELECT * FROM ({newest_feed_rows_cleaned}) WHERE show_id IS NOT NULL),
members AS (SELECT * FROM ({extended_members}) WHERE dimension = 'directors'),
source_rows AS (
  SELECT show_id, director FROM feed
  UNION ALL
  SELECT show_id, director FROM staged
  WHERE show_id IN (SELECT show_id FROM catalog) AND show_id NOT IN (SELECT show_id FROM feed)
),
pieces AS (
  SELECT show_id, name FROM (SELECT show_id, trim(unnest(string_split(director, ',')), ' ') AS name
                             FROM source_rows WHERE director IS NOT NULL AND director <> '')
  WHERE name <> ''
)
SELECT DISTINCT p.show_id, m.member_id AS director_id
FROM pieces p JOIN members m ON FOLDKEY(p.name) = FOLDKEY(m.name)
