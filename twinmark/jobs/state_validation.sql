SELECT 'orphan_member' AS rule, product_duplicate_id AS header_id, product_id FROM product_duplicate_lists
WHERE product_duplicate_id NOT IN (SELECT id FROM product_duplicates)
UNION ALL
SELECT 'null_product', product_duplicate_id, product_id FROM product_duplicate_lists WHERE product_id IS NULL
UNION ALL
SELECT 'unknown_product', product_duplicate_id, product_id FROM product_duplicate_lists
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL
SELECT 'repeated_member', product_duplicate_id, product_id FROM (
  SELECT *, row_number() OVER (PARTITION BY product_duplicate_id, external_id, product_id, deleted_at,
                                            created_at, updated_at) AS k
  FROM product_duplicate_lists) WHERE k > 1
UNION ALL
SELECT 'repeated_title', id, NULL::BIGINT FROM product_duplicates h
WHERE EXISTS (SELECT 1 FROM product_duplicates o WHERE o.title = h.title AND o.id < h.id)
