-- trim_token: each director piece and the piece without outer spaces.
WITH cleaned AS ({cleaned}),
pieces AS (SELECT show_id, unnest(string_split(director, ',')) AS piece FROM cleaned WHERE director IS NOT NULL)
SELECT show_id, piece, trim(piece, ' ') AS trimmed FROM pieces
