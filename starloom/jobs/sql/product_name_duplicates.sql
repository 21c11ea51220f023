-- Product names shared by two or more catalogue rows, compared exactly.
SELECT name, CAST(count(*) AS BIGINT) AS products, min(product_id) AS min_product_id
FROM src_product WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
