-- left_join_chain
WITH {catalog_tables},
{catalog_rows}
SELECT c.show_id, c.title, l.name AS director FROM catalog c LEFT JOIN (SELECT b.show_id, d.name FROM titles_directors b JOIN directors d ON b.director_id = d.id) l ON c.show_id = l.show_id
