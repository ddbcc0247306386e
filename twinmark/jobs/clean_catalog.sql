-- One spelling per category and gender (the most frequent, without outer spaces) and per code marker.
WITH category_forms AS (
  SELECT upper(replace(form, 'ß', 'SS')) AS folded, form FROM (SELECT trim(category, ' ') AS form, count(*) AS n FROM products WHERE category IS NOT NULL GROUP BY 1)
  QUALIFY row_number() OVER (PARTITION BY folded ORDER BY n DESC, encode(form)) = 1),
gender_forms AS (
  SELECT upper(replace(form, 'ß', 'SS')) AS folded, form FROM (SELECT trim(gender, ' ') AS form, count(*) AS n FROM products WHERE gender IS NOT NULL GROUP BY 1)
  QUALIFY row_number() OVER (PARTITION BY folded ORDER BY n DESC, encode(form)) = 1)
SELECT id, external_id,
       array_to_string(list_transform(string_split(tags, ','), lambda t:
         CASE WHEN regexp_matches(t, '^ *[Pp][Rr][Oo][Dd][Uu][Cc][Tt][Ii][Dd]:')
              THEN 'ProductID: ' || trim(substr(ltrim(t, ' '), 11), ' ') ELSE t END), ',') AS tags,
       c.form AS category, g.form AS gender, created_at, deleted_at
FROM products
LEFT JOIN category_forms c ON c.folded = upper(replace(trim(category, ' '), 'ß', 'SS'))
LEFT JOIN gender_forms g ON g.folded = upper(replace(trim(gender, ' '), 'ß', 'SS'))
