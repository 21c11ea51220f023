SELECT 'person' AS dimension, row_number() OVER (ORDER BY p.business_entity_id, c.customer_id) AS dimension_key,
    p.business_entity_id AS natural_id, coalesce(p.first_name, 'Unknown') AS first_name,
    coalesce(p.last_name, 'Unknown') AS last_name, NULL AS product_name, NULL::timestamp AS order_date_sql,
    NULL::int AS order_month_number, NULL AS order_month_name
FROM src_customer c JOIN src_person p ON p.business_entity_id = c.person_id
UNION ALL
SELECT 'product', row_number() OVER (ORDER BY product_id), product_id, NULL, NULL, coalesce(name, 'Unknown'), NULL, NULL, NULL
FROM src_product
UNION ALL
SELECT 'order_date', row_number() OVER (ORDER BY sales_order_id), sales_order_id, NULL, NULL, NULL, order_date,
    month(order_date)::int, monthname(order_date)
FROM src_order_header WHERE online_order_flag
