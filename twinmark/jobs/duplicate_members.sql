-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL),
sel AS (SELECT group_title FROM live
        WHERE group_title IS NOT NULL AND created_at < TIMESTAMP '$run_date 00:00:00'
        GROUP BY 1 HAVING count(*) >= 2)
SELECT group_title, id AS product_id, external_id
FROM live WHERE group_title IN (SELECT group_title FROM sel)
