-- lateral_join: each row paired with its own trimmed country pieces, blanks kept.
WITH cleaned AS ({cleaned})
SELECT show_id, trim(unnest(string_split(country, ',')), ' ') AS country
FROM cleaned WHERE country IS NOT NULL AND country <> ''
