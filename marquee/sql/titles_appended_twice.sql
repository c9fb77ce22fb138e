-- insert_select: the projected titles appended twice.
SELECT * FROM ({titles_projection}) UNION ALL SELECT * FROM ({titles_projection})
