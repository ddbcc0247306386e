-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
-- Titles in binary order get consecutive ids after the largest stored header id.
WITH sel AS (SELECT group_title FROM (
               SELECT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products
               WHERE deleted_at IS NULL AND created_at < TIMESTAMP '$run_date 00:00:00')
             WHERE group_title IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT ((SELECT coalesce(max(id), 0) FROM product_duplicates)
        + row_number() OVER (ORDER BY group_title COLLATE "C"))::BIGINT AS id,
       group_title AS title
FROM sel
