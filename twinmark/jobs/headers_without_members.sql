SELECT id, title, created_at FROM product_duplicates
WHERE id NOT IN (SELECT product_duplicate_id FROM product_duplicate_lists)
