-- json_export: the ranked catalogue, one JSON object per title.
WITH {catalog_tables},
{catalog_rows},
ranked AS (SELECT *, row_number() OVER (ORDER BY ORDERKEY(title) NULLS FIRST, show_id) AS rank FROM catalog)
SELECT CAST(rank AS INTEGER) AS rank,
       CAST(to_json({'show_id': show_id, 'title': title, 'type': type, 'release_year': release_year,
                     'rating': rating, 'duration': duration, 'date_added': date_added,
                     'description': description, 'directors': directors, 'countries': countries,
                     'categories': categories}) AS VARCHAR) AS line
FROM ranked
