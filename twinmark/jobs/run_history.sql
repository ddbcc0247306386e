WITH h AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY created_at, id) AS k FROM product_duplicates),
m AS (SELECT product_duplicate_id AS id, count(*) AS n_rows FROM product_duplicate_lists GROUP BY 1)
SELECT CAST(h.created_at AS DATE) AS run_date, count(*)::BIGINT AS headers,
       count(*) FILTER (WHERE h.k > 1)::BIGINT AS rewritten_titles,
       coalesce(sum(m.n_rows), 0)::BIGINT AS member_rows
FROM h LEFT JOIN m USING (id)
GROUP BY 1
