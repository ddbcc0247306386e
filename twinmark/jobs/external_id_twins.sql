-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
SELECT external_id, count(*)::BIGINT AS products, count(DISTINCT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender)::BIGINT AS keys,
       count(*) FILTER (WHERE (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NULL)::BIGINT AS null_keys
FROM products WHERE deleted_at IS NULL AND external_id IS NOT NULL
GROUP BY external_id HAVING count(*) >= 2
