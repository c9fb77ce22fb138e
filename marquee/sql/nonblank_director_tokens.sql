-- filter_nonblank_token: trimmed director pieces that are not blank.
WITH cleaned AS ({cleaned}),
pieces AS (
  SELECT show_id, trim(unnest(string_split(director, ',')), ' ') AS name
  FROM cleaned WHERE director IS NOT NULL AND director <> ''
)
SELECT show_id, name FROM pieces WHERE name <> ''
