-- Titles that share title text, year and a director with another, in groups that may be chains.
WITH RECURSIVE {catalog_tables}, {catalog_rows},
works AS (SELECT show_id, FOLDKEY(title_text) AS title, release_year, unnest(directors) AS director
          FROM (SELECT *, trim(title, ' ') AS title_text FROM catalog)),
linked AS (SELECT DISTINCT a.show_id AS a, b.show_id AS b FROM works a JOIN works b USING (title, release_year, director)),
reached AS (SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a)
SELECT a AS show_id, min(b) AS work_id, count(*) AS titles FROM reached GROUP BY a HAVING count(*) > 1
