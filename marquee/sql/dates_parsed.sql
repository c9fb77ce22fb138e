-- parse_mixed_dates: the cleaned date text and the date of the first format that parses it.
WITH cleaned AS ({cleaned})
SELECT show_id, date_added AS date_text,
       CAST(try_strptime(trim(date_added, ' '),
            ['%B %d, %Y', '%b %d, %Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d',
             '%m/%d/%Y', '%d/%m/%Y', '%m.%d.%Y', '%d.%m.%Y', '%d %B %Y', '%d %b %Y', '%d-%b-%Y', '%Y%m%d', '%B %Y', '%Y']) AS DATE)
         AS date_added
FROM cleaned
