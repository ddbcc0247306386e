WITH pairs AS (SELECT h.id AS hid, h.title, h.created_at AS hc, m.product_id, m.external_id, m.created_at
               FROM product_duplicates h JOIN product_duplicate_lists m ON h.id = m.product_duplicate_id
               WHERE m.product_id IS NOT NULL),
newest AS (SELECT title, product_id, max((hc, hid)) AS top, min(created_at) AS first_seen
           FROM pairs GROUP BY 1, 2),
ext AS (SELECT p.title, p.product_id, min(p.external_id) AS external_id
        FROM pairs p JOIN newest n ON p.title = n.title AND p.product_id = n.product_id
                                   AND (p.hc, p.hid) = n.top
        GROUP BY 1, 2),
latest AS (SELECT title, arg_max(id, (created_at, id)) AS hid FROM product_duplicates GROUP BY title)
SELECT latest.hid AS product_duplicate_id, n.title, n.product_id, ext.external_id, n.first_seen
FROM newest n JOIN ext USING (title, product_id) JOIN latest USING (title)
