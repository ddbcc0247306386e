SELECT 1::BIGINT AS run_id, m.product_duplicate_id, h.title, m.product_id, m.external_id,
       m.deleted_at, m.created_at, m.updated_at
FROM product_duplicate_lists m LEFT JOIN product_duplicates h ON h.id = m.product_duplicate_id
