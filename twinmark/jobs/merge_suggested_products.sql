-- Of the live, marked products listed under a header of their own key, the smallest id of a key stays.
WITH keyed AS (SELECT id, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS title FROM products
               WHERE deleted_at IS NULL AND contains(tags, 'ProductID: ')
                 AND trim(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), ' ') <> ''),
able AS (SELECT id, title, min(id) OVER (PARTITION BY title) AS kept FROM keyed
         WHERE EXISTS (SELECT 1 FROM product_duplicates h JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id
                       WHERE m.deleted_at IS NULL AND m.product_id = keyed.id AND h.title = keyed.title))
SELECT p.id, external_id, tags, category, gender, created_at,
       CASE WHEN kept IS NULL THEN deleted_at ELSE TIMESTAMP '$run_ts' END AS deleted_at, kept AS merged_into
FROM products p LEFT JOIN (SELECT id, kept FROM able WHERE id <> kept) r ON r.id = p.id
