-- First version of the product dimension over the whole catalogue.
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key,
       product_id,
       coalesce(name, 'Unknown') AS product_name,
       list_price AS current_price,
       TIMESTAMP '2011-05-31 00:00:00' AS valid_from,
       TIMESTAMP '9999-12-31 00:00:00' AS valid_to
FROM src_product
