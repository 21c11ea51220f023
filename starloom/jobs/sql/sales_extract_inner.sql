-- First-draft staging: distinct lines of online orders whose product and customer exist.
WITH lines AS (
  SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total, unit_price, unit_price_discount
  FROM src_order_detail)
SELECT l.sales_order_detail_id, l.sales_order_id, l.product_id, h.customer_id, l.order_qty, l.line_total,
       l.unit_price, l.unit_price_discount
FROM lines l
JOIN src_order_header h ON h.sales_order_id = l.sales_order_id AND h.online_order_flag
JOIN src_product p ON p.product_id = l.product_id
JOIN src_customer c ON c.customer_id = h.customer_id
