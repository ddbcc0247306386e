SELECT DISTINCT m.product_duplicate_id, m.product_id,
       CASE WHEN p.id IS NULL THEN 'missing' ELSE 'deleted' END AS state, p.deleted_at AS product_deleted_at
FROM product_duplicate_lists m LEFT JOIN products p ON p.id = m.product_id
WHERE m.product_id IS NOT NULL AND (p.id IS NULL OR p.deleted_at IS NOT NULL)
