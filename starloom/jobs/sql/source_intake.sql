-- Rows read and distinct rows per extract.
SELECT 'src_customer' AS table_name, (SELECT count(*) FROM src_customer) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM src_customer)) AS distinct_rows
UNION ALL SELECT 'src_person', (SELECT count(*) FROM src_person), (SELECT count(*) FROM (SELECT DISTINCT * FROM src_person))
UNION ALL SELECT 'src_product', (SELECT count(*) FROM src_product), (SELECT count(*) FROM (SELECT DISTINCT * FROM src_product))
UNION ALL SELECT 'src_order_header', (SELECT count(*) FROM src_order_header), (SELECT count(*) FROM (SELECT DISTINCT * FROM src_order_header))
UNION ALL SELECT 'src_order_detail', (SELECT count(*) FROM src_order_detail), (SELECT count(*) FROM (SELECT DISTINCT * FROM src_order_detail))
UNION ALL SELECT 'product_changes', (SELECT count(*) FROM product_changes), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_changes))
UNION ALL SELECT 'customer_changes', (SELECT count(*) FROM customer_changes), (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_changes))
