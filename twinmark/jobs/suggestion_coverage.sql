-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH live AS (SELECT *, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products WHERE deleted_at IS NULL AND (upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender) IS NOT NULL), pairs AS (SELECT h.id, h.title, h.created_at AS hc, h.updated_at AS header_updated_at, m.product_id,
                  m.external_id, m.deleted_at AS member_deleted_at
           FROM product_duplicates h JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id),
dup AS (SELECT * FROM live WHERE group_title IN (SELECT group_title FROM live GROUP BY 1 HAVING count(*) >= 2)),
stored AS (SELECT DISTINCT title, product_id FROM pairs WHERE product_id IS NOT NULL),
c AS (SELECT count(*) AS duplicated,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stored s WHERE s.title = dup.group_title
                                                                 AND s.product_id = dup.id)) AS covered
      FROM dup)
SELECT duplicated::BIGINT AS duplicated, covered::BIGINT AS covered, (duplicated - covered)::BIGINT AS uncovered,
       CASE WHEN duplicated > 0 THEN covered / duplicated END AS coverage
FROM c
