-- Raw export with missing-value markers nulled in every column and the year typed.
WITH marked AS (
  SELECT CASE WHEN COLUMNS(*) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                                  '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                                  'nan', 'null')
              THEN NULL ELSE COLUMNS(*) END
  FROM title_export
)
SELECT show_id, type, title, director, cast_list, country, date_added,
       TRY_CAST(regexp_extract(trim(release_year, ' '), '^([+-]?[0-9]+)(\.0*)?$', 1) AS INTEGER) AS release_year,
       rating, duration, listed_in, description
FROM marked
