-- Feed records replayed one by one per id on top of the catalog row; each change of a value is a version.
WITH RECURSIVE
valid AS (SELECT DISTINCT ON (seq) * FROM product_feed
          WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
            AND NOT (op IN ('insert', 'update') AND created_at IS NULL)),
placed AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS step FROM valid),
replay AS (
  SELECT ids.id, 0::BIGINT AS step, p.id IS NOT NULL AS present, p.id IS NOT NULL AS begins,
         p.external_id, p.tags, p.category, p.gender, p.created_at, p.deleted_at,
         NULL::BIGINT AS from_seq, NULL::TIMESTAMPTZ AS from_at
  FROM (SELECT id FROM products UNION SELECT id FROM valid) ids LEFT JOIN products p ON p.id = ids.id
  UNION ALL
  SELECT id, step, present,
         present AND (NOT was_present OR new IS DISTINCT FROM old),
         new.external_id, new.tags, new.category, new.gender, new.created_at, new.deleted_at, seq, arrived_at
  FROM (
    SELECT r.id, f.step, f.seq, f.arrived_at, r.present AS was_present, r.present OR f.op <> 'delete' AS present,
           {'external_id': r.external_id, 'tags': r.tags, 'category': r.category, 'gender': r.gender,
            'created_at': r.created_at, 'deleted_at': r.deleted_at} AS old,
           CASE WHEN f.op <> 'delete'
                THEN {'external_id': f.external_id, 'tags': f.tags, 'category': f.category, 'gender': f.gender,
                      'created_at': f.created_at, 'deleted_at': r.deleted_at}
                ELSE {'external_id': r.external_id, 'tags': r.tags, 'category': r.category, 'gender': r.gender,
                      'created_at': r.created_at, 'deleted_at': CASE WHEN r.present THEN f.deleted_at END} END AS new
    FROM replay r JOIN placed f ON f.id = r.id AND f.step = r.step + 1))
SELECT id, row_number() OVER w AS version, external_id, tags, category, gender, created_at, deleted_at,
       from_seq, from_at, lead(from_seq) OVER w AS to_seq
FROM replay WHERE begins
WINDOW w AS (PARTITION BY id ORDER BY step)
