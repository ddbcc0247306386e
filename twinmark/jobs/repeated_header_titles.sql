SELECT title, count(*)::BIGINT AS headers, min(created_at) AS first_created, max(created_at) AS last_created
FROM product_duplicates GROUP BY title HAVING count(*) >= 2
