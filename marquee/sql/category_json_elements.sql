-- json_array_unnest: each category list rebuilt as a JSON array of strings and unnested;
-- a list that makes invalid JSON yields nothing.
WITH cleaned AS ({cleaned}),
docs AS (
  SELECT show_id, '["' || replace(listed_in, ',', '","') || '"]' AS doc FROM cleaned WHERE listed_in <> ''
)
SELECT show_id, unnest(CASE WHEN json_valid(doc) THEN from_json(doc, '["VARCHAR"]') END) AS category FROM docs
