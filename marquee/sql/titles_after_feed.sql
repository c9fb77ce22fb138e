-- incremental_update: catalogue titles with the newest feed version of each title merged in.
WITH {catalog_tables},
{catalog_rows},
feed AS (SELECT * FROM ({newest_feed_rows_cleaned}) WHERE show_id IS NOT NULL)
SELECT show_id, title, type, release_year, rating, duration, date_added, description, version_at FROM feed
UNION ALL
SELECT show_id, title, type, release_year, rating, duration, date_added, description,
       CAST(NULL AS TIMESTAMPTZ) AS version_at
FROM catalog WHERE show_id NOT IN (SELECT show_id FROM feed)
