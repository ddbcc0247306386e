-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL), dup AS (SELECT group_title FROM live GROUP BY 1 HAVING count(*) >= 2)
SELECT created_at::DATE AS day, count(*)::BIGINT AS created,
       count(*) FILTER (WHERE deleted_at IS NULL)::BIGINT AS live,
       count(*) FILTER (WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IN (SELECT group_title FROM dup))::BIGINT AS duplicated
FROM products WHERE created_at IS NOT NULL GROUP BY 1
