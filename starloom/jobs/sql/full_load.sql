-- Unversioned star over all online orders, thirty-year calendar from 2010.
WITH cal AS (
  SELECT CAST(range AS DATE) AS date_sql, CAST(row_number() OVER (ORDER BY range) AS BIGINT) AS date_key
  FROM range(TIMESTAMP '2010-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY)),
cust AS (
  SELECT c.customer_id, CAST(row_number() OVER (ORDER BY c.customer_id) AS BIGINT) AS individual_customer_key
  FROM src_customer c JOIN src_person p ON p.business_entity_id = c.person_id
  WHERE c.person_id IS NOT NULL AND c.store_id IS NULL),
prod AS (SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key FROM src_product),
lines AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total FROM src_order_detail),
staged AS (
  SELECT h.sales_order_id, l.sales_order_detail_id, l.product_id AS line_product_id, h.customer_id, h.order_date,
         cal.date_key, cust.individual_customer_key, prod.product_key, l.order_qty, l.line_total
  FROM src_order_header h
  LEFT JOIN lines l ON l.sales_order_id = h.sales_order_id
  LEFT JOIN prod ON prod.product_id = l.product_id
  LEFT JOIN cust ON cust.customer_id = h.customer_id
  LEFT JOIN cal ON cal.date_sql = CAST(h.order_date AS DATE)
  WHERE h.online_order_flag),
ok AS (
  SELECT * FROM staged
  WHERE date_key IS NOT NULL AND individual_customer_key IS NOT NULL AND product_key IS NOT NULL
    AND order_qty IS NOT NULL AND line_total IS NOT NULL)
SELECT date_key, individual_customer_key, product_key,
       CAST(sum(order_qty) AS INTEGER) AS product_quantity,
       CAST(sum(line_total) AS DECIMAL(38, 6)) AS line_total
FROM ok
GROUP BY date_key, individual_customer_key, product_key
