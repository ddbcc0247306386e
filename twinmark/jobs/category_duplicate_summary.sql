-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL), k AS (SELECT group_title, count(*) AS total FROM live GROUP BY 1)
SELECT upper(replace(category, 'ß', 'SS')) AS category_key, count(*)::BIGINT AS products,
       count(DISTINCT CASE WHEN k.total >= 2 THEN live.group_title END)::BIGINT AS groups,
       count(*) FILTER (WHERE k.total >= 2)::BIGINT AS in_groups
FROM live JOIN k USING (group_title) GROUP BY 1
