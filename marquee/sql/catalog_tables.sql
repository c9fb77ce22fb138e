-- The staged rows and the three dimensions and bridges built from them (a list of CTEs).
cleaned AS ({cleaned}),
staged AS (
  SELECT show_id, type, title, director, cast_list, country,
         CAST(try_strptime(trim(date_added, ' '),
            ['%B %d, %Y', '%b %d, %Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d',
             '%m/%d/%Y', '%d/%m/%Y', '%m.%d.%Y', '%d.%m.%Y', '%d %B %Y', '%d %b %Y', '%d-%b-%Y', '%Y%m%d', '%B %Y', '%Y']) AS DATE) AS date_added,
         release_year, rating, duration, listed_in, description
  FROM cleaned
),
directors_pieces AS (
  SELECT * FROM (SELECT show_id, trim(unnest(string_split(director, ',')), ' ') AS name
                 FROM staged WHERE director IS NOT NULL AND director <> '') WHERE name <> ''
),
directors AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name, FOLDKEY(name) AS k
  FROM (SELECT min(name) AS name FROM (SELECT DISTINCT name FROM directors_pieces) GROUP BY FOLDKEY(name))
),
titles_directors AS (
  SELECT DISTINCT p.show_id, d.id AS director_id FROM directors_pieces p JOIN directors d ON FOLDKEY(p.name) = d.k
),
countries_pieces AS (
  SELECT * FROM (SELECT show_id, trim(unnest(string_split(country, ',')), ' ') AS name
                 FROM staged WHERE country IS NOT NULL AND country <> '')
),
countries AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name, FOLDKEY(name) AS k
  FROM (SELECT min(name) AS name FROM (SELECT DISTINCT name FROM countries_pieces) GROUP BY FOLDKEY(name))
),
titles_countries AS (
  SELECT DISTINCT p.show_id, d.id AS country_id FROM countries_pieces p JOIN countries d ON FOLDKEY(p.name) = d.k
),
categories_pieces AS (
  SELECT * FROM (SELECT show_id, trim(unnest(string_split(listed_in, ',')), ' ') AS name
                 FROM staged WHERE listed_in IS NOT NULL AND listed_in <> '')
),
categories AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name, FOLDKEY(name) AS k
  FROM (SELECT min(name) AS name FROM (SELECT DISTINCT name FROM categories_pieces) GROUP BY FOLDKEY(name))
),
titles_categories AS (
  SELECT DISTINCT p.show_id, d.id AS category_id FROM categories_pieces p JOIN categories d ON FOLDKEY(p.name) = d.k
)
