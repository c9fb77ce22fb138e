-- check_types: raw values that do not fit their declared type or length.
WITH raw AS (
  SELECT *,
         CASE WHEN show_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE show_id END AS key,
         release_year IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                          '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS year_marker,
         TRY_CAST(regexp_extract(trim(release_year, ' '), '^([+-]?[0-9]+)(\.0*)?$', 1) AS INTEGER) AS year_int
  FROM title_export
)
SELECT DISTINCT key AS key_value, column_name, value FROM (
  SELECT key, 'release_year' AS column_name, release_year AS value FROM raw
   WHERE release_year IS NOT NULL AND NOT year_marker AND year_int IS NULL
  UNION ALL SELECT key, 'show_id', show_id FROM raw WHERE length(show_id) > 10
  UNION ALL SELECT key, 'title', title FROM raw WHERE length(title) > 255
  UNION ALL SELECT key, 'type', type FROM raw WHERE length(type) > 10
  UNION ALL SELECT key, 'rating', rating FROM raw WHERE length(rating) > 10
  UNION ALL SELECT key, 'duration', duration FROM raw WHERE length(duration) > 20
)
