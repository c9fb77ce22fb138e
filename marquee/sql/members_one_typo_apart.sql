-- Members of one dimension whose names differ by one typing error at most, case and accents aside.
WITH {catalog_tables}, {catalog_rows}, {catalog_names},
members AS (SELECT dimension, name, count(*) AS titles, translate(strip_accents(lower(name)), 'ßø', '12') AS form
            FROM names GROUP BY dimension, name)
SELECT a.dimension, a.name, a.titles, b.name AS similar_name, b.titles AS similar_titles
FROM members a JOIN members b ON a.dimension = b.dimension AND (a.titles > b.titles OR a.titles = b.titles AND a.name < b.name)
WHERE abs(length(a.form) - length(b.form)) < 2 AND damerau_levenshtein(a.form, b.form) < 2
