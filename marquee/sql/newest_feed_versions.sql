-- latest_title_versions: newest version per show_id of the delivery feed.
WITH usable AS (
  SELECT DISTINCT ON (feed_file, feed_line) * FROM title_updates
  WHERE show_id IS NOT NULL AND trim(show_id, ' ') <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY show_id
                               ORDER BY exported_at DESC, received_at DESC, feed_file DESC, feed_line DESC) AS rn,
         count(*) OVER (PARTITION BY show_id) AS versions
  FROM usable
)
SELECT feed_file, feed_line, exported_at, received_at, show_id, type, title, director, cast_list, country,
       date_added, release_year, rating, duration, listed_in, description, CAST(versions AS BIGINT) AS versions
FROM ranked WHERE rn = 1
