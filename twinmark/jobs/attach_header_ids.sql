-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL),
sel AS (SELECT group_title FROM live WHERE created_at < TIMESTAMP '$run_date 00:00:00'
        GROUP BY 1 HAVING count(*) >= 2),
ids AS (SELECT group_title,
               (SELECT coalesce(max(id), 0) FROM product_duplicates)
               + row_number() OVER (ORDER BY group_title COLLATE "C") AS hid
        FROM sel)
SELECT ids.hid::BIGINT AS product_duplicate_id, l.group_title, l.id AS product_id, l.external_id
FROM live l JOIN ids USING (group_title)
