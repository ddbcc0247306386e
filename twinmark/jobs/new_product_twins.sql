-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL),
new AS (SELECT * FROM live WHERE created_at >= TIMESTAMP '$window_start 00:00:00'
                              AND created_at < TIMESTAMP '$run_date 00:00:00')
SELECT n.id, n.group_title, count(o.id)::BIGINT AS twins, min(o.id) AS earliest_twin
FROM new n LEFT JOIN live o ON o.group_title = n.group_title AND o.id <> n.id
GROUP BY n.id, n.group_title
