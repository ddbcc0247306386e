WITH m1 AS (SELECT DISTINCT h.title, m.product_id FROM product_duplicate_lists m JOIN (
              SELECT title, arg_max(id, (created_at, id)) AS id FROM product_duplicates
              WHERE created_at <= TIMESTAMP '$t1' GROUP BY title) h ON h.id = m.product_duplicate_id
            WHERE m.product_id IS NOT NULL),
m2 AS (SELECT DISTINCT h.title, m.product_id FROM product_duplicate_lists m JOIN (
         SELECT title, arg_max(id, (created_at, id)) AS id FROM product_duplicates
         WHERE created_at <= TIMESTAMP '$t2' GROUP BY title) h ON h.id = m.product_duplicate_id
       WHERE m.product_id IS NOT NULL)
SELECT title, product_id, 'joined' AS change FROM (SELECT * FROM m2 EXCEPT SELECT * FROM m1)
UNION ALL
SELECT title, product_id, 'left' AS change FROM (SELECT * FROM m1 EXCEPT SELECT * FROM m2)
