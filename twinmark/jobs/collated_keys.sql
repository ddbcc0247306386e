-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
-- Case- and accent-insensitive classes: lower-casing and stripping accents agree with
-- the Unicode root collation on the characters these keys hold.
WITH k AS (SELECT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products
           WHERE deleted_at IS NULL AND created_at < TIMESTAMP '$run_date 00:00:00')
SELECT min(group_title COLLATE "C") AS group_title, count(*)::BIGINT AS n,
       count(DISTINCT group_title)::BIGINT AS spellings
FROM k WHERE group_title IS NOT NULL
GROUP BY lower(strip_accents(group_title))
HAVING count(*) >= 2
