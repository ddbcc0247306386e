-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH t AS (SELECT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) AS code_u, upper(replace(category, 'ß', 'SS')) AS category_u, gender FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL)
SELECT code_u || '-' || category_u AS prefix, rtrim(lower(gender), ' ') AS gender_norm,
       count(DISTINCT gender)::BIGINT AS spellings, count(*)::BIGINT AS products
FROM t GROUP BY 1, 2 HAVING count(DISTINCT gender) >= 2
