-- The ten terms most searched for in each week, with their requests of the week before.
WITH asked AS (
  SELECT trim(term, ' ') AS spelling, CAST(date_trunc('week', requested_at) AS DATE) AS week
  FROM search_requests WHERE trim(term, ' ') <> ''
),
terms AS (SELECT FOLDKEY(spelling) AS k, min(spelling) AS term FROM asked GROUP BY 1),
weekly AS (SELECT week, term, count(*) AS requests FROM asked JOIN terms ON FOLDKEY(spelling) = k GROUP BY ALL)
SELECT w.week, row_number() OVER (PARTITION BY w.week ORDER BY w.requests DESC, w.term) AS rank, w.term, w.requests,
       coalesce(b.requests, 0) AS before
FROM weekly w LEFT JOIN weekly b ON b.term = w.term AND b.week = w.week - 7
QUALIFY rank <= 10
