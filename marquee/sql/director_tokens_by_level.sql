-- split_with_position: the tokens a left-to-right peel emits, with their level.
WITH cleaned AS ({cleaned}),
parts AS (
  SELECT show_id, string_split(director, ',') AS p
  FROM cleaned WHERE director IS NOT NULL AND director <> ''
),
numbered AS (
  SELECT show_id, unnest(p) AS name, unnest(range(1, len(p) + 1)) AS level, len(p) AS n FROM parts
)
SELECT show_id, CAST(level AS INTEGER) AS level, name FROM numbered
WHERE NOT (level = n AND name = '' AND n > 1)
