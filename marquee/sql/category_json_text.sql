-- concat_strings: the category list wrapped as a JSON array text.
WITH cleaned AS ({cleaned})
SELECT show_id, '["' || listed_in || '"]' AS doc FROM cleaned
