SELECT h.id, h.title, min(m.product_id) AS product_id
FROM product_duplicates h JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id
WHERE m.product_id IS NOT NULL GROUP BY h.id, h.title HAVING count(DISTINCT m.product_id) = 1
