SELECT seq, id, op, arrived_at,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'bad_op'
            ELSE 'null_created_at' END AS reason
FROM (SELECT DISTINCT * FROM product_feed)
WHERE id IS NULL OR op IS NULL OR op NOT IN ('insert', 'update', 'delete')
   OR (op IN ('insert', 'update') AND created_at IS NULL)
