-- monthly_releases: the titles and feed versions that each month's release holds; only the last stays.
WITH {catalog_tables},
{catalog_rows},
months AS (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS month FROM title_updates),
keys AS (
  SELECT show_id, min(received_at) AS since FROM title_updates
  WHERE trim(show_id, ' ') <> ''
    AND show_id NOT IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  GROUP BY show_id
),
updated AS (SELECT month, show_id FROM months JOIN keys ON since < month + INTERVAL 1 MONTH)
SELECT month,
       CAST((SELECT count(*) FROM catalog) + count(*) FILTER (show_id NOT IN (SELECT show_id FROM catalog)) AS BIGINT) AS titles,
       count(*) AS updated, month = (SELECT max(month) FROM months) AS readable
FROM updated GROUP BY month
