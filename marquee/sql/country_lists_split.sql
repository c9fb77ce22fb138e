-- split_to_array: each catalogue title's joined country text split back into a list.
WITH {catalog_tables},
{catalog_rows}
SELECT c.show_id,
       CASE WHEN l.t IS NULL OR l.t = '' THEN []::VARCHAR[] ELSE string_split(l.t, ',') END AS countries
FROM catalog c
LEFT JOIN (SELECT b.show_id, array_to_string(list_sort(list(d.name)), ',') AS t
           FROM titles_countries b JOIN countries d ON b.country_id = d.id GROUP BY b.show_id) l
  ON c.show_id = l.show_id
