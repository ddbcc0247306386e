-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH new AS (SELECT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products
             WHERE deleted_at IS NULL AND created_at >= TIMESTAMP '$window_start 00:00:00'
               AND created_at < TIMESTAMP '$run_date 00:00:00'),
old AS (SELECT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products
        WHERE deleted_at IS NULL AND created_at < TIMESTAMP '$window_start 00:00:00'
          AND id NOT IN (SELECT product_id FROM product_duplicate_lists WHERE product_id IS NOT NULL)),
a AS (SELECT group_title FROM (SELECT * FROM new UNION ALL SELECT * FROM old)
      WHERE group_title IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
b AS (SELECT group_title FROM (SELECT * FROM new UNION ALL SELECT title FROM product_duplicates)
      WHERE group_title IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT coalesce(a.group_title, b.group_title) AS group_title,
       CASE WHEN a.group_title IS NOT NULL AND b.group_title IS NOT NULL THEN 'AB'
            WHEN a.group_title IS NOT NULL THEN 'A' ELSE 'B' END AS found_by
FROM a FULL OUTER JOIN b ON a.group_title = b.group_title
