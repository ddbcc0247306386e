SELECT id, split_part(string_split(tags, 'ProductID: ')[-1], ',', 1) AS code
FROM products
