-- Live products that share their key, against the listed ones under headers of that title.
WITH keyed AS (SELECT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS title, id AS product_id FROM products WHERE deleted_at IS NULL),
due AS (SELECT title, product_id FROM keyed WHERE title IS NOT NULL QUALIFY count(*) OVER (PARTITION BY title) >= 2),
stored AS (SELECT DISTINCT h.title, m.product_id FROM product_duplicates h
           JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id
           WHERE m.product_id IS NOT NULL AND m.deleted_at IS NULL)
SELECT title, product_id,
       CASE WHEN s.product_id IS NULL THEN 'add' WHEN d.product_id IS NULL THEN 'drop' ELSE 'keep' END AS action
FROM due d FULL JOIN stored s USING (title, product_id)
