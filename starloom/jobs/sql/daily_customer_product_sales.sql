-- Per day, private buyer and product: quantity, exact revenue and contributing orders.
WITH lines AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total FROM src_order_detail),
ind AS (
  SELECT c.customer_id FROM src_customer c JOIN src_person p ON p.business_entity_id = c.person_id
  WHERE c.person_id IS NOT NULL AND c.store_id IS NULL)
SELECT CAST(h.order_date AS DATE) AS order_day, h.customer_id, l.product_id,
       CAST(sum(l.order_qty) AS BIGINT) AS quantity,
       CAST(sum(l.line_total) AS DECIMAL(38, 6)) AS line_total,
       CAST(count(DISTINCT h.sales_order_id) AS BIGINT) AS orders
FROM src_order_header h
JOIN lines l ON l.sales_order_id = h.sales_order_id
WHERE h.online_order_flag
  AND CAST(h.order_date AS DATE) BETWEEN DATE '2011-01-01' AND DATE '2014-12-31'
  AND h.customer_id IN (SELECT customer_id FROM ind)
  AND l.product_id IN (SELECT product_id FROM src_product)
GROUP BY 1, 2, 3
