WITH pairs AS (SELECT h.id, h.title, h.created_at AS hc, h.updated_at AS header_updated_at, m.product_id,
                  m.external_id, m.deleted_at AS member_deleted_at
           FROM product_duplicates h JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id)
SELECT product_id, count(DISTINCT title)::BIGINT AS titles, count(DISTINCT id)::BIGINT AS headers
FROM pairs WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT title) >= 2
