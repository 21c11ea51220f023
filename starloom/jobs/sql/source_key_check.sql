-- Source keys shared by rows that differ in some column.
WITH v AS (
  SELECT 'src_customer' AS table_name, customer_id AS key_value FROM (SELECT DISTINCT * FROM src_customer)
  UNION ALL SELECT 'src_person', business_entity_id FROM (SELECT DISTINCT * FROM src_person)
  UNION ALL SELECT 'src_product', product_id FROM (SELECT DISTINCT * FROM src_product)
  UNION ALL SELECT 'src_order_header', sales_order_id FROM (SELECT DISTINCT * FROM src_order_header)
  UNION ALL SELECT 'src_order_detail', sales_order_detail_id FROM (SELECT DISTINCT * FROM src_order_detail)
  UNION ALL SELECT 'product_changes', change_id FROM (SELECT DISTINCT * FROM product_changes)
  UNION ALL SELECT 'customer_changes', change_id FROM (SELECT DISTINCT * FROM customer_changes))
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS variants
FROM v GROUP BY table_name, key_value HAVING count(*) > 1
