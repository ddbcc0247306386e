WITH pairs AS (SELECT h.id, h.title, h.created_at AS hc, h.updated_at AS header_updated_at, m.product_id,
                  m.external_id, m.deleted_at AS member_deleted_at
           FROM product_duplicates h JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id)
SELECT title, count(*)::BIGINT AS rows, count(DISTINCT product_id)::BIGINT AS distinct_products,
       count(*) / count(DISTINCT product_id) AS ratio
FROM pairs WHERE product_id IS NOT NULL GROUP BY title HAVING count(*) > count(DISTINCT product_id)
