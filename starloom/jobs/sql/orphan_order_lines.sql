-- Distinct lines whose order never arrived or whose product the catalogue never held.
WITH lines AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id FROM src_order_detail),
known AS (
  SELECT product_id FROM src_product
  UNION SELECT product_id FROM product_changes WHERE op = 'I'),
flagged AS (
  SELECT l.*,
         l.sales_order_id NOT IN (SELECT sales_order_id FROM src_order_header) AS missing_order,
         l.product_id NOT IN (SELECT product_id FROM known) AS unknown_product
  FROM lines l)
SELECT * FROM flagged WHERE missing_order OR unknown_product
