-- date_parse_loss: non-empty date texts that parse to nothing, with their row counts.
WITH cleaned AS ({cleaned})
SELECT date_added, CAST(count(*) AS BIGINT) AS rows FROM cleaned
WHERE date_added IS NOT NULL
  AND try_strptime(trim(date_added, ' '),
        ['%B %d, %Y', '%b %d, %Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d',
         '%m/%d/%Y', '%d/%m/%Y', '%m.%d.%Y', '%d.%m.%Y', '%d %B %Y', '%d %b %Y', '%d-%b-%Y', '%Y%m%d', '%B %Y', '%Y']) IS NULL
GROUP BY date_added
