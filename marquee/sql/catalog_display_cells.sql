-- display_rows: the ranked catalogue as text cells, '-' for null, '' or an empty list.
WITH {catalog_tables},
{catalog_rows},
ranked AS (SELECT *, row_number() OVER (ORDER BY ORDERKEY(title) NULLS FIRST, show_id) AS rank FROM catalog)
SELECT CAST(rank AS INTEGER) AS rank,
       coalesce(nullif(show_id, ''), '-') AS show_id,
       coalesce(nullif(title, ''), '-') AS title,
       coalesce(nullif(type, ''), '-') AS type,
       coalesce(CAST(release_year AS VARCHAR), '-') AS release_year,
       coalesce(nullif(rating, ''), '-') AS rating,
       coalesce(nullif(duration, ''), '-') AS duration,
       coalesce(strftime(date_added, '%Y-%m-%d'), '-') AS date_added,
       coalesce(nullif(description, ''), '-') AS description,
       coalesce(nullif(array_to_string(directors, ','), ''), '-') AS directors,
       coalesce(nullif(array_to_string(countries, ','), ''), '-') AS countries,
       coalesce(nullif(array_to_string(categories, ','), ''), '-') AS categories
FROM ranked
