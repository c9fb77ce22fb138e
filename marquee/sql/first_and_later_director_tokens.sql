-- union_all: level-1 tokens and later tokens of the peel, duplicates kept.
WITH cleaned AS ({cleaned}),
parts AS (
  SELECT show_id, string_split(director, ',') AS p
  FROM cleaned WHERE director IS NOT NULL AND director <> ''
),
numbered AS (
  SELECT show_id, unnest(p) AS name, unnest(range(1, len(p) + 1)) AS level, len(p) AS n FROM parts
),
tokens AS (SELECT * FROM numbered WHERE NOT (level = n AND name = '' AND n > 1))
SELECT show_id, name, true AS first FROM tokens WHERE level = 1
UNION ALL
SELECT show_id, name, false AS first FROM tokens WHERE level >= 2
