-- load_with_quarantine: the export's different rows that cannot be published, with reasons.
WITH given AS (SELECT row_number() OVER () AS r, * FROM (SELECT DISTINCT * FROM title_export)),
marked AS (
  SELECT r, CASE WHEN COLUMNS(* EXCLUDE r) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                                               '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                                               'nan', 'null')
                 THEN NULL ELSE COLUMNS(* EXCLUDE r) END
  FROM given
),
keys AS (SELECT r, FOLDKEY(show_id) AS fold FROM marked WHERE show_id IS NOT NULL),
found AS (
  SELECT r, 'show_id:not_null' AS reason FROM marked WHERE show_id IS NULL
  UNION ALL SELECT r, 'title:not_null' FROM marked WHERE title IS NULL
  UNION ALL SELECT r, 'show_id:unique' FROM keys WHERE fold IN (SELECT fold FROM keys GROUP BY fold HAVING count(*) > 1)
  UNION ALL SELECT r, 'show_id:type' FROM marked WHERE length(show_id) > 10
  UNION ALL SELECT r, 'type:type' FROM marked WHERE length(type) > 10
  UNION ALL SELECT r, 'rating:type' FROM marked WHERE length(rating) > 10
  UNION ALL SELECT r, 'duration:type' FROM marked WHERE length(duration) > 20
  UNION ALL SELECT r, 'title:type' FROM marked WHERE length(title) > 255
  UNION ALL SELECT r, 'release_year:type' FROM marked WHERE release_year IS NOT NULL
    AND TRY_CAST(regexp_extract(trim(release_year, ' '), '^([+-]?[0-9]+)(\.0*)?$', 1) AS INTEGER) IS NULL
  UNION SELECT r, 'director:type' FROM (SELECT r, unnest(string_split(director, ',')) AS name FROM marked)
    WHERE length(trim(name, ' ')) > 255
  UNION SELECT r, 'country:type' FROM (SELECT r, unnest(string_split(country, ',')) AS name FROM marked)
    WHERE length(trim(name, ' ')) > 100
  UNION SELECT r, 'listed_in:type' FROM (SELECT r, unnest(string_split(listed_in, ',')) AS name FROM marked)
    WHERE length(trim(name, ' ')) > 100
)
SELECT show_id, type, title, director, cast_list, country, date_added, release_year, rating, duration, listed_in,
       description, reasons
FROM given JOIN (SELECT r, list_sort(list(DISTINCT reason)) AS reasons FROM found GROUP BY r) USING (r)
