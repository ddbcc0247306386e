-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
WITH f AS (SELECT DISTINCT * FROM product_feed),
first_ins AS (SELECT id, min(seq) AS seq FROM f
              WHERE op = 'insert' AND id IS NOT NULL AND created_at IS NOT NULL
                AND id NOT IN (SELECT id FROM products) GROUP BY id),
u AS (SELECT id, external_id, tags, category, gender, deleted_at FROM products
      UNION ALL
      SELECT f.id, f.external_id, f.tags, f.category, f.gender, f.deleted_at FROM f JOIN first_ins USING (id, seq)),
live AS (SELECT id, external_id, upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM u WHERE deleted_at IS NULL),
sel AS (SELECT group_title FROM live WHERE group_title IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT group_title AS title, id AS product_id, external_id FROM live JOIN sel USING (group_title)
