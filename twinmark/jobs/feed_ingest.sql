-- Valid records, one per seq, applied per id in seq order: the last insert/update sets the
-- descriptive columns, the last delete sets deleted_at; a new id exists from its first upsert.
WITH f AS (SELECT DISTINCT * FROM product_feed),
v AS (SELECT * FROM f WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
                        AND NOT (op IN ('insert', 'update') AND created_at IS NULL)),
lu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                      FROM v WHERE op IN ('insert', 'update')) WHERE rn = 1),
fu AS (SELECT id, min(seq) AS first_up FROM v WHERE op IN ('insert', 'update') GROUP BY id),
ld AS (SELECT * FROM (SELECT id, seq, deleted_at, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
                      FROM v WHERE op = 'delete') WHERE rn = 1),
ids AS (SELECT id FROM products UNION SELECT id FROM v),
after AS (
  SELECT ids.id,
         CASE WHEN lu.id IS NOT NULL THEN lu.external_id ELSE p.external_id END AS external_id,
         CASE WHEN lu.id IS NOT NULL THEN lu.tags ELSE p.tags END AS tags,
         CASE WHEN lu.id IS NOT NULL THEN lu.category ELSE p.category END AS category,
         CASE WHEN lu.id IS NOT NULL THEN lu.gender ELSE p.gender END AS gender,
         CASE WHEN lu.id IS NOT NULL THEN lu.created_at ELSE p.created_at END AS created_at,
         CASE WHEN ld.id IS NOT NULL AND (p.id IS NOT NULL OR ld.seq > fu.first_up) THEN ld.deleted_at
              WHEN p.id IS NOT NULL THEN p.deleted_at END AS deleted_at
  FROM ids LEFT JOIN products p ON p.id = ids.id LEFT JOIN lu ON lu.id = ids.id
           LEFT JOIN fu ON fu.id = ids.id LEFT JOIN ld ON ld.id = ids.id
  WHERE p.id IS NOT NULL OR lu.id IS NOT NULL)
SELECT id, external_id, tags, category, gender, created_at, deleted_at FROM after
