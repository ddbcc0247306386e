-- DuckDB upper-cases ß to ẞ; the key uses the full Unicode mapping (ß -> SS), hence the replace.
SELECT group_title, count(*)::BIGINT AS n FROM (
  SELECT upper(replace(split_part(string_split(tags, 'ProductID: ')[-1], ',', 1), 'ß', 'SS')) || '-' || upper(replace(category, 'ß', 'SS')) || '-' || gender AS group_title FROM products
  WHERE deleted_at IS NULL AND created_at >= TIMESTAMP '$window_start 00:00:00'
    AND created_at < TIMESTAMP '$run_date 00:00:00'
  UNION ALL
  SELECT title FROM product_duplicates)
WHERE group_title IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
