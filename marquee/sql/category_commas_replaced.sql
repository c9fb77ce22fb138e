-- replace_literal: each comma of the category list replaced by '","'.
WITH cleaned AS ({cleaned})
SELECT show_id, replace(listed_in, ',', '","') AS replaced FROM cleaned
