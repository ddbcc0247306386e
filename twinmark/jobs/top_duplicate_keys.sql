-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL), s AS (SELECT group_title, count(*) AS n FROM live GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, group_title COLLATE "C")::INTEGER AS rank, group_title, n::BIGINT AS n
FROM s ORDER BY n DESC, group_title COLLATE "C" LIMIT $top_k
