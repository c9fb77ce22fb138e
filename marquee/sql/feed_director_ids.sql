-- surrogate_keys: dense ids for the director names of every feed row, all versions.
WITH marked AS (
  SELECT CASE WHEN director IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                                '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
              THEN NULL ELSE director END AS director
  FROM title_updates
),
names AS (
  SELECT DISTINCT name FROM (SELECT trim(unnest(string_split(director, ',')), ' ') AS name
                             FROM marked WHERE director IS NOT NULL AND director <> '') WHERE name <> ''
)
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name
FROM (SELECT min(name) AS name FROM names GROUP BY FOLDKEY(name))
