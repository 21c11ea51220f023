-- Source values that do not fit the warehouse columns they feed.
SELECT DISTINCT * FROM (
  SELECT 'src_person' AS table_name, business_entity_id AS row_id, 'first_name' AS column_name
  FROM src_person WHERE length(first_name) > 50
  UNION ALL
  SELECT 'src_person', business_entity_id, 'last_name' FROM src_person WHERE length(last_name) > 50
  UNION ALL
  SELECT 'src_product', product_id, 'name' FROM src_product WHERE length(name) > 50
  UNION ALL
  SELECT 'src_order_detail', sales_order_detail_id, 'order_qty' FROM src_order_detail
  WHERE order_qty < -32768 OR order_qty > 32767
  UNION ALL
  SELECT 'src_order_header', sales_order_id, 'order_date' FROM src_order_header
  WHERE CAST(order_date AS DATE) < DATE '2011-01-01' OR CAST(order_date AS DATE) > DATE '2014-12-31')
