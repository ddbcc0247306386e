SELECT id, external_id, tags, category, gender, created_at,
       CASE WHEN deleted_at <= TIMESTAMP '$as_of' THEN deleted_at END AS deleted_at
FROM products
WHERE created_at <= TIMESTAMP '$as_of'
