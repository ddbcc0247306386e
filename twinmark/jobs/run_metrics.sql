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
sizes AS (SELECT group_title, count(*) AS size FROM live JOIN sel USING (group_title) GROUP BY 1)
SELECT count(*)::BIGINT AS groups, coalesce(sum(size), 0)::BIGINT AS members,
       coalesce(max(size), 0)::BIGINT AS largest_group,
       (SELECT count(*) FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NULL)::BIGINT AS null_key_rows
FROM sizes
