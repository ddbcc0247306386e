-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL),
new AS (SELECT group_title FROM live WHERE created_at >= TIMESTAMP '$window_start 00:00:00'
                                         AND created_at < TIMESTAMP '$run_date 00:00:00'),
old AS (SELECT group_title FROM live WHERE created_at < TIMESTAMP '$window_start 00:00:00'
          AND id NOT IN (SELECT product_id FROM product_duplicate_lists WHERE product_id IS NOT NULL)),
a AS (SELECT group_title FROM (SELECT * FROM new UNION ALL SELECT * FROM old) GROUP BY 1 HAVING count(*) >= 2),
b AS (SELECT group_title FROM (SELECT * FROM new UNION ALL SELECT title FROM product_duplicates)
      WHERE group_title IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
sel AS (SELECT group_title FROM a UNION SELECT group_title FROM b),
stored AS (SELECT DISTINCT h.title, m.product_id FROM product_duplicates h
           JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id WHERE m.product_id IS NOT NULL),
remaining AS (SELECT l.* FROM live l JOIN sel USING (group_title)
              WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.title = l.group_title AND s.product_id = l.id)),
latest AS (SELECT title, arg_max(id, (created_at, id)) AS hid FROM product_duplicates GROUP BY title),
fresh AS (SELECT group_title,
                 (SELECT coalesce(max(id), 0) FROM product_duplicates)
                 + row_number() OVER (ORDER BY group_title COLLATE "C") AS hid
          FROM (SELECT DISTINCT group_title FROM remaining) t
          WHERE group_title NOT IN (SELECT title FROM latest)),
ids AS (SELECT title AS group_title, hid FROM latest UNION ALL SELECT group_title, hid FROM fresh)
SELECT ids.hid::BIGINT AS product_duplicate_id, r.group_title AS title, r.id AS product_id, r.external_id,
       NULL::TIMESTAMP AS deleted_at, TIMESTAMP '$run_ts' AS created_at, TIMESTAMP '$run_ts' AS updated_at
FROM remaining r JOIN ids USING (group_title)
