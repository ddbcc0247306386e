-- Each day's catalog counted anew at the midnight that ends it.
WITH days AS (SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS ends
              FROM generate_series(DATE '$backlog_first', DATE '$backlog_last', INTERVAL 1 DAY) g(d)),
keyed AS (
  SELECT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS title,
         created_at, deleted_at
  FROM products),
sizes AS (
  SELECT day, ends, title, count(*) AS n
  FROM days JOIN keyed ON created_at < ends AND (deleted_at IS NULL OR deleted_at >= ends)
  WHERE title IS NOT NULL GROUP BY ALL),
named AS (SELECT title, min(created_at) AS since FROM product_duplicates GROUP BY title)
SELECT days.day,
       coalesce(sum(n), 0)::BIGINT AS products,
       count(*) FILTER (n >= 2) AS groups,
       coalesce(sum(n - 1) FILTER (n >= 2), 0)::BIGINT AS surplus,
       count(*) FILTER (n >= 2 AND since < sizes.ends) AS suggested
FROM days LEFT JOIN sizes USING (day) LEFT JOIN named USING (title)
GROUP BY days.day
