-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
-- Case- and accent-insensitive classes: lower-casing and stripping accents agree with
-- the Unicode root collation on the characters these keys hold.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL),
c AS (SELECT *, lower(strip_accents(group_title)) AS class_key FROM live),
titles AS (SELECT class_key, min(group_title COLLATE "C") AS title FROM c GROUP BY 1),
sel AS (SELECT class_key FROM c WHERE created_at < TIMESTAMP '$run_date 00:00:00'
        GROUP BY 1 HAVING count(*) >= 2)
SELECT titles.title, c.id AS product_id, c.external_id
FROM c JOIN sel USING (class_key) JOIN titles USING (class_key)
