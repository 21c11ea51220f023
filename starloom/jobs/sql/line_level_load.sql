-- First-draft line fact: distinct lines of online orders keyed by person, product and order.
WITH lines AS (
  SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total, unit_price, unit_price_discount
  FROM src_order_detail),
person_dim AS (
  SELECT c.person_id, CAST(row_number() OVER (ORDER BY c.person_id, c.customer_id) AS BIGINT) AS k
  FROM src_customer c JOIN src_person p ON p.business_entity_id = c.person_id
  WHERE c.person_id IS NOT NULL),
person_key AS (SELECT person_id, min(k) AS individual_customer_key FROM person_dim GROUP BY person_id),
prod AS (SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key FROM src_product),
order_dim AS (
  SELECT sales_order_id, CAST(row_number() OVER (ORDER BY sales_order_id) AS BIGINT) AS date_key
  FROM src_order_header WHERE online_order_flag)
SELECT od.date_key, pk.individual_customer_key, pr.product_key,
       CAST(l.order_qty AS SMALLINT) AS order_product_quantity,
       l.line_total, l.unit_price, l.unit_price_discount AS discount_unit_price,
       CAST(round(l.unit_price * (1 - l.unit_price_discount), 4) AS DECIMAL(19, 4)) AS actual_unit_price
FROM lines l
JOIN src_order_header h ON h.sales_order_id = l.sales_order_id AND h.online_order_flag
JOIN src_customer c ON c.customer_id = h.customer_id
JOIN person_key pk ON pk.person_id = c.person_id
JOIN prod pr ON pr.product_id = l.product_id
JOIN order_dim od ON od.sales_order_id = h.sales_order_id
WHERE l.order_qty BETWEEN -32768 AND 32767
