-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL),
pairs AS (SELECT h.title, m.product_id FROM product_duplicates h JOIN product_duplicate_lists m
          ON h.id = m.product_duplicate_id),
live_now AS (SELECT group_title AS title, count(*) AS live_now FROM live GROUP BY 1 HAVING count(*) >= 2),
stored AS (SELECT DISTINCT title, product_id FROM pairs WHERE product_id IS NOT NULL)
SELECT t.title, n.live_now::BIGINT AS live_now, count(s.product_id)::BIGINT AS stored, count(l.id)::BIGINT AS stored_live
FROM (SELECT DISTINCT title FROM pairs) t
JOIN live_now n ON n.title = t.title
LEFT JOIN stored s ON s.title = t.title
LEFT JOIN live l ON l.id = s.product_id AND l.group_title = s.title
GROUP BY t.title, n.live_now
