-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH pairs AS (SELECT h.id, h.title, h.created_at AS hc, h.updated_at AS header_updated_at, m.product_id,
                  m.external_id, m.deleted_at AS member_deleted_at
           FROM product_duplicates h JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id)
SELECT DISTINCT pairs.title, pairs.product_id, (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) AS current_title
FROM pairs JOIN products p ON p.id = pairs.product_id
WHERE (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NULL OR (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) <> pairs.title
