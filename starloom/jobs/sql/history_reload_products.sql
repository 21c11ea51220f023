SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, coalesce(name, 'Unknown') AS product_name,
    list_price AS current_price, TIMESTAMP '2011-05-31' AS valid_from, TIMESTAMP '2099-12-31' AS valid_to
FROM src_product
