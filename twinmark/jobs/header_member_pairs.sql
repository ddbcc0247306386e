WITH pairs AS (SELECT h.id, h.title, h.created_at AS hc, h.updated_at AS header_updated_at, m.product_id,
                  m.external_id, m.deleted_at AS member_deleted_at
           FROM product_duplicates h JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id)
SELECT id, title, header_updated_at, product_id, external_id, member_deleted_at FROM pairs
