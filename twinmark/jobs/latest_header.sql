SELECT title, arg_max(id, (created_at, id)) AS id, max(created_at) AS created_at,
       arg_max(updated_at, (created_at, id)) AS updated_at, count(*)::BIGINT AS headers
FROM product_duplicates GROUP BY title
