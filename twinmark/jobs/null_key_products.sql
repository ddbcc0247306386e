SELECT id, created_at, CASE WHEN tags IS NULL THEN 'tags' WHEN category IS NULL THEN 'category' ELSE 'gender' END AS cause
FROM products WHERE deleted_at IS NULL AND (tags IS NULL OR category IS NULL OR gender IS NULL)
