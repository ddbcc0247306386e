-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
-- Running count per key over inserts in seq order; the alert is the first seq where
-- catalog rows plus inserts so far reach two.
WITH f AS (SELECT DISTINCT * FROM product_feed),
first_ins AS (SELECT id, min(seq) AS seq FROM f
              WHERE op = 'insert' AND id IS NOT NULL AND created_at IS NOT NULL
                AND id NOT IN (SELECT id FROM products) GROUP BY id),
rows AS (SELECT f.seq, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM f JOIN first_ins USING (id, seq) WHERE f.deleted_at IS NULL),
base AS (SELECT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title, count(*) AS base_count FROM products WHERE deleted_at IS NULL GROUP BY 1),
ranked AS (SELECT group_title, seq, row_number() OVER (PARTITION BY group_title ORDER BY seq) AS k
           FROM rows WHERE group_title IS NOT NULL)
SELECT r.group_title, coalesce(any_value(b.base_count), 0)::BIGINT AS base_count,
       min(r.seq) FILTER (WHERE coalesce(b.base_count, 0) + r.k >= 2) AS alert_seq
FROM ranked r LEFT JOIN base b USING (group_title)
GROUP BY r.group_title
HAVING min(r.seq) FILTER (WHERE coalesce(b.base_count, 0) + r.k >= 2) IS NOT NULL
