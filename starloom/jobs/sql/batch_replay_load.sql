-- The whole fact after the initial load and both incremental runs.
WITH ch_p1 AS (SELECT DISTINCT change_id, batch_id, op, product_id, name, list_price FROM product_changes WHERE batch_id <= 1),
lastc_p1 AS (
  SELECT product_id, name, list_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC, change_id DESC) AS rn FROM ch_p1) WHERE rn = 1),
lastid_p1 AS (
  SELECT product_id, op FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC, change_id DESC) AS rn
    FROM ch_p1 WHERE op IN ('I', 'D')) WHERE rn = 1),
snap_p1 AS (
  SELECT k.product_id,
         coalesce(CASE WHEN lc.product_id IS NOT NULL THEN lc.name ELSE b.name END, 'Unknown') AS product_name,
         CASE WHEN lc.product_id IS NOT NULL THEN lc.list_price ELSE b.list_price END AS current_price
  FROM (SELECT product_id FROM src_product UNION SELECT product_id FROM lastc_p1) k
  LEFT JOIN src_product b ON b.product_id = k.product_id
  LEFT JOIN lastc_p1 lc ON lc.product_id = k.product_id
  LEFT JOIN lastid_p1 li ON li.product_id = k.product_id
  WHERE CASE WHEN li.op = 'I' THEN true WHEN li.op = 'D' THEN false ELSE b.product_id IS NOT NULL END),
ch_p2 AS (SELECT DISTINCT change_id, batch_id, op, product_id, name, list_price FROM product_changes WHERE batch_id <= 2),
lastc_p2 AS (
  SELECT product_id, name, list_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC, change_id DESC) AS rn FROM ch_p2) WHERE rn = 1),
lastid_p2 AS (
  SELECT product_id, op FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC, change_id DESC) AS rn
    FROM ch_p2 WHERE op IN ('I', 'D')) WHERE rn = 1),
snap_p2 AS (
  SELECT k.product_id,
         coalesce(CASE WHEN lc.product_id IS NOT NULL THEN lc.name ELSE b.name END, 'Unknown') AS product_name,
         CASE WHEN lc.product_id IS NOT NULL THEN lc.list_price ELSE b.list_price END AS current_price
  FROM (SELECT product_id FROM src_product UNION SELECT product_id FROM lastc_p2) k
  LEFT JOIN src_product b ON b.product_id = k.product_id
  LEFT JOIN lastc_p2 lc ON lc.product_id = k.product_id
  LEFT JOIN lastid_p2 li ON li.product_id = k.product_id
  WHERE CASE WHEN li.op = 'I' THEN true WHEN li.op = 'D' THEN false ELSE b.product_id IS NOT NULL END),
ch_c1 AS (SELECT DISTINCT change_id, batch_id, op, customer_id, person_id, store_id, first_name, last_name FROM customer_changes WHERE batch_id <= 1),
lastc_c1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, change_id DESC) AS rn FROM ch_c1) WHERE rn = 1),
lastid_c1 AS (
  SELECT customer_id, op FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, change_id DESC) AS rn
    FROM ch_c1 WHERE op IN ('I', 'D')) WHERE rn = 1),
acct_c1 AS (
  SELECT k.customer_id, lc.customer_id IS NOT NULL AS changed,
         CASE WHEN lc.customer_id IS NOT NULL THEN lc.person_id ELSE b.person_id END AS person_id,
         CASE WHEN lc.customer_id IS NOT NULL THEN lc.store_id ELSE b.store_id END AS store_id,
         lc.first_name, lc.last_name
  FROM (SELECT customer_id FROM src_customer UNION SELECT customer_id FROM lastc_c1) k
  LEFT JOIN src_customer b ON b.customer_id = k.customer_id
  LEFT JOIN lastc_c1 lc ON lc.customer_id = k.customer_id
  LEFT JOIN lastid_c1 li ON li.customer_id = k.customer_id
  WHERE CASE WHEN li.op = 'I' THEN true WHEN li.op = 'D' THEN false ELSE b.customer_id IS NOT NULL END),
snap_c1 AS (
  SELECT a.customer_id AS individual_customer_id,
         coalesce(CASE WHEN a.changed THEN a.first_name ELSE p.first_name END, 'Unknown') AS first_name,
         coalesce(CASE WHEN a.changed THEN a.last_name ELSE p.last_name END, 'Unknown') AS last_name
  FROM acct_c1 a LEFT JOIN src_person p ON p.business_entity_id = a.person_id
  WHERE a.person_id IS NOT NULL AND a.store_id IS NULL AND (a.changed OR p.business_entity_id IS NOT NULL)),
ch_c2 AS (SELECT DISTINCT change_id, batch_id, op, customer_id, person_id, store_id, first_name, last_name FROM customer_changes WHERE batch_id <= 2),
lastc_c2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, change_id DESC) AS rn FROM ch_c2) WHERE rn = 1),
lastid_c2 AS (
  SELECT customer_id, op FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, change_id DESC) AS rn
    FROM ch_c2 WHERE op IN ('I', 'D')) WHERE rn = 1),
acct_c2 AS (
  SELECT k.customer_id, lc.customer_id IS NOT NULL AS changed,
         CASE WHEN lc.customer_id IS NOT NULL THEN lc.person_id ELSE b.person_id END AS person_id,
         CASE WHEN lc.customer_id IS NOT NULL THEN lc.store_id ELSE b.store_id END AS store_id,
         lc.first_name, lc.last_name
  FROM (SELECT customer_id FROM src_customer UNION SELECT customer_id FROM lastc_c2) k
  LEFT JOIN src_customer b ON b.customer_id = k.customer_id
  LEFT JOIN lastc_c2 lc ON lc.customer_id = k.customer_id
  LEFT JOIN lastid_c2 li ON li.customer_id = k.customer_id
  WHERE CASE WHEN li.op = 'I' THEN true WHEN li.op = 'D' THEN false ELSE b.customer_id IS NOT NULL END),
snap_c2 AS (
  SELECT a.customer_id AS individual_customer_id,
         coalesce(CASE WHEN a.changed THEN a.first_name ELSE p.first_name END, 'Unknown') AS first_name,
         coalesce(CASE WHEN a.changed THEN a.last_name ELSE p.last_name END, 'Unknown') AS last_name
  FROM acct_c2 a LEFT JOIN src_person p ON p.business_entity_id = a.person_id
  WHERE a.person_id IS NOT NULL AND a.store_id IS NULL AND (a.changed OR p.business_entity_id IS NOT NULL)),
dim_p0 AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id,
         coalesce(name, 'Unknown') AS product_name, list_price AS current_price,
         TIMESTAMP '2011-05-31 00:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM src_product),
dim_c0 AS (
  SELECT CAST(row_number() OVER (ORDER BY c.customer_id) AS BIGINT) AS individual_customer_key,
         c.customer_id AS individual_customer_id,
         coalesce(p.first_name, 'Unknown') AS first_name, coalesce(p.last_name, 'Unknown') AS last_name,
         TIMESTAMP '2011-05-31 00:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM src_customer c JOIN src_person p ON p.business_entity_id = c.person_id
  WHERE c.person_id IS NOT NULL AND c.store_id IS NULL),
open_p1 AS (SELECT * FROM dim_p0 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00'),
cls_p1 AS (
  SELECT coalesce(o.product_id, s.product_id) AS product_id,
         CASE WHEN o.product_id IS NULL THEN 'new' WHEN s.product_id IS NULL THEN 'deleted'
              WHEN o.product_name IS DISTINCT FROM s.product_name OR o.current_price IS DISTINCT FROM s.current_price THEN 'changed' END AS change_class
  FROM open_p1 o FULL JOIN snap_p1 s ON o.product_id = s.product_id),
new_p1 AS (
  SELECT CAST((SELECT max(product_key) FROM dim_p0)
              + row_number() OVER (ORDER BY CASE c.change_class WHEN 'new' THEN 0 ELSE 1 END, c.product_id) AS BIGINT) AS product_key,
         s.product_id, s.product_name, s.current_price,
         TIMESTAMP '2013-12-31 01:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM cls_p1 c JOIN snap_p1 s ON s.product_id = c.product_id
  WHERE c.change_class IN ('new', 'changed')),
dim_p1 AS (
  SELECT d.product_key, d.product_id, d.product_name, d.current_price, d.valid_from,
         CASE WHEN d.valid_to = TIMESTAMP '9999-12-31 00:00:00' AND c.change_class IN ('deleted', 'changed') THEN TIMESTAMP '2013-12-31 00:00:00'
              ELSE d.valid_to END AS valid_to
  FROM dim_p0 d LEFT JOIN cls_p1 c ON c.product_id = d.product_id
  UNION ALL SELECT * FROM new_p1),
open_c1 AS (SELECT * FROM dim_c0 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00'),
cls_c1 AS (
  SELECT coalesce(o.individual_customer_id, s.individual_customer_id) AS individual_customer_id,
         CASE WHEN o.individual_customer_id IS NULL THEN 'new' WHEN s.individual_customer_id IS NULL THEN 'deleted'
              WHEN o.first_name IS DISTINCT FROM s.first_name OR o.last_name IS DISTINCT FROM s.last_name THEN 'changed' END AS change_class
  FROM open_c1 o FULL JOIN snap_c1 s ON o.individual_customer_id = s.individual_customer_id),
new_c1 AS (
  SELECT CAST((SELECT max(individual_customer_key) FROM dim_c0)
              + row_number() OVER (ORDER BY CASE c.change_class WHEN 'new' THEN 0 ELSE 1 END, c.individual_customer_id) AS BIGINT) AS individual_customer_key,
         s.individual_customer_id, s.first_name, s.last_name,
         TIMESTAMP '2013-12-31 01:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM cls_c1 c JOIN snap_c1 s ON s.individual_customer_id = c.individual_customer_id
  WHERE c.change_class IN ('new', 'changed')),
dim_c1 AS (
  SELECT d.individual_customer_key, d.individual_customer_id, d.first_name, d.last_name, d.valid_from,
         CASE WHEN d.valid_to = TIMESTAMP '9999-12-31 00:00:00' AND c.change_class IN ('deleted', 'changed') THEN TIMESTAMP '2013-12-31 00:00:00'
              ELSE d.valid_to END AS valid_to
  FROM dim_c0 d LEFT JOIN cls_c1 c ON c.individual_customer_id = d.individual_customer_id
  UNION ALL SELECT * FROM new_c1),
open_p2 AS (SELECT * FROM dim_p1 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00'),
cls_p2 AS (
  SELECT coalesce(o.product_id, s.product_id) AS product_id,
         CASE WHEN o.product_id IS NULL THEN 'new' WHEN s.product_id IS NULL THEN 'deleted'
              WHEN o.product_name IS DISTINCT FROM s.product_name OR o.current_price IS DISTINCT FROM s.current_price THEN 'changed' END AS change_class
  FROM open_p2 o FULL JOIN snap_p2 s ON o.product_id = s.product_id),
new_p2 AS (
  SELECT CAST((SELECT max(product_key) FROM dim_p1)
              + row_number() OVER (ORDER BY CASE c.change_class WHEN 'new' THEN 0 ELSE 1 END, c.product_id) AS BIGINT) AS product_key,
         s.product_id, s.product_name, s.current_price,
         TIMESTAMP '2014-03-31 01:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM cls_p2 c JOIN snap_p2 s ON s.product_id = c.product_id
  WHERE c.change_class IN ('new', 'changed')),
dim_p2 AS (
  SELECT d.product_key, d.product_id, d.product_name, d.current_price, d.valid_from,
         CASE WHEN d.valid_to = TIMESTAMP '9999-12-31 00:00:00' AND c.change_class IN ('deleted', 'changed') THEN TIMESTAMP '2014-03-31 00:00:00'
              ELSE d.valid_to END AS valid_to
  FROM dim_p1 d LEFT JOIN cls_p2 c ON c.product_id = d.product_id
  UNION ALL SELECT * FROM new_p2),
open_c2 AS (SELECT * FROM dim_c1 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00'),
cls_c2 AS (
  SELECT coalesce(o.individual_customer_id, s.individual_customer_id) AS individual_customer_id,
         CASE WHEN o.individual_customer_id IS NULL THEN 'new' WHEN s.individual_customer_id IS NULL THEN 'deleted'
              WHEN o.first_name IS DISTINCT FROM s.first_name OR o.last_name IS DISTINCT FROM s.last_name THEN 'changed' END AS change_class
  FROM open_c2 o FULL JOIN snap_c2 s ON o.individual_customer_id = s.individual_customer_id),
new_c2 AS (
  SELECT CAST((SELECT max(individual_customer_key) FROM dim_c1)
              + row_number() OVER (ORDER BY CASE c.change_class WHEN 'new' THEN 0 ELSE 1 END, c.individual_customer_id) AS BIGINT) AS individual_customer_key,
         s.individual_customer_id, s.first_name, s.last_name,
         TIMESTAMP '2014-03-31 01:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM cls_c2 c JOIN snap_c2 s ON s.individual_customer_id = c.individual_customer_id
  WHERE c.change_class IN ('new', 'changed')),
dim_c2 AS (
  SELECT d.individual_customer_key, d.individual_customer_id, d.first_name, d.last_name, d.valid_from,
         CASE WHEN d.valid_to = TIMESTAMP '9999-12-31 00:00:00' AND c.change_class IN ('deleted', 'changed') THEN TIMESTAMP '2014-03-31 00:00:00'
              ELSE d.valid_to END AS valid_to
  FROM dim_c1 d LEFT JOIN cls_c2 c ON c.individual_customer_id = d.individual_customer_id
  UNION ALL SELECT * FROM new_c2),
cal AS (
  SELECT CAST(range AS DATE) AS date_sql, CAST(row_number() OVER (ORDER BY range) AS BIGINT) AS date_key,
         CAST(year(range) AS INTEGER) AS year, CAST(month(range) AS INTEGER) AS month_number
  FROM range(TIMESTAMP '2011-01-01', TIMESTAMP '2015-01-01', INTERVAL 1 DAY)),
lines AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total FROM src_order_detail),
staged0 AS (
  SELECT h.sales_order_id, l.sales_order_detail_id, l.product_id AS line_product_id, h.customer_id, h.order_date,
         cal.date_key, oc.individual_customer_key, op.product_key, l.order_qty, l.line_total
  FROM src_order_header h
  LEFT JOIN lines l ON l.sales_order_id = h.sales_order_id
  LEFT JOIN (SELECT * FROM dim_p0 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') op ON op.product_id = l.product_id
  LEFT JOIN (SELECT * FROM dim_c0 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') oc ON oc.individual_customer_id = h.customer_id
  LEFT JOIN cal ON cal.date_sql = CAST(h.order_date AS DATE)
  WHERE h.online_order_flag AND CAST(h.order_date AS DATE) <= DATE '2013-12-31'),
rej0 AS (
  SELECT * FROM staged0
  WHERE date_key IS NULL OR individual_customer_key IS NULL OR product_key IS NULL OR order_qty IS NULL OR line_total IS NULL),
fact0 AS (
  SELECT date_key, individual_customer_key, product_key,
         CAST(sum(order_qty) AS INTEGER) AS product_quantity, CAST(sum(line_total) AS DECIMAL(38, 6)) AS line_total
  FROM staged0
  WHERE NOT (date_key IS NULL OR individual_customer_key IS NULL OR product_key IS NULL OR order_qty IS NULL OR line_total IS NULL)
  GROUP BY date_key, individual_customer_key, product_key),
staged1 AS (
  SELECT h.sales_order_id, l.sales_order_detail_id, l.product_id AS line_product_id, h.customer_id, h.order_date,
         cal.date_key, oc.individual_customer_key, op.product_key, l.order_qty, l.line_total
  FROM src_order_header h
  LEFT JOIN lines l ON l.sales_order_id = h.sales_order_id
  LEFT JOIN (SELECT * FROM dim_p1 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') op ON op.product_id = l.product_id
  LEFT JOIN (SELECT * FROM dim_c1 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') oc ON oc.individual_customer_id = h.customer_id
  LEFT JOIN cal ON cal.date_sql = CAST(h.order_date AS DATE)
  WHERE h.online_order_flag AND CAST(h.order_date AS DATE) > DATE '2013-12-31' AND CAST(h.order_date AS DATE) <= DATE '2014-03-31'),
rej1 AS (
  SELECT * FROM staged1
  WHERE date_key IS NULL OR individual_customer_key IS NULL OR product_key IS NULL OR order_qty IS NULL OR line_total IS NULL),
fact1 AS (
  SELECT date_key, individual_customer_key, product_key,
         CAST(sum(order_qty) AS INTEGER) AS product_quantity, CAST(sum(line_total) AS DECIMAL(38, 6)) AS line_total
  FROM staged1
  WHERE NOT (date_key IS NULL OR individual_customer_key IS NULL OR product_key IS NULL OR order_qty IS NULL OR line_total IS NULL)
  GROUP BY date_key, individual_customer_key, product_key),
staged2 AS (
  SELECT h.sales_order_id, l.sales_order_detail_id, l.product_id AS line_product_id, h.customer_id, h.order_date,
         cal.date_key, oc.individual_customer_key, op.product_key, l.order_qty, l.line_total
  FROM src_order_header h
  LEFT JOIN lines l ON l.sales_order_id = h.sales_order_id
  LEFT JOIN (SELECT * FROM dim_p2 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') op ON op.product_id = l.product_id
  LEFT JOIN (SELECT * FROM dim_c2 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') oc ON oc.individual_customer_id = h.customer_id
  LEFT JOIN cal ON cal.date_sql = CAST(h.order_date AS DATE)
  WHERE h.online_order_flag AND CAST(h.order_date AS DATE) > DATE '2014-03-31' AND CAST(h.order_date AS DATE) <= DATE '2014-06-30'),
rej2 AS (
  SELECT * FROM staged2
  WHERE date_key IS NULL OR individual_customer_key IS NULL OR product_key IS NULL OR order_qty IS NULL OR line_total IS NULL),
fact2 AS (
  SELECT date_key, individual_customer_key, product_key,
         CAST(sum(order_qty) AS INTEGER) AS product_quantity, CAST(sum(line_total) AS DECIMAL(38, 6)) AS line_total
  FROM staged2
  WHERE NOT (date_key IS NULL OR individual_customer_key IS NULL OR product_key IS NULL OR order_qty IS NULL OR line_total IS NULL)
  GROUP BY date_key, individual_customer_key, product_key)
SELECT * FROM (SELECT * FROM fact0 UNION ALL SELECT * FROM fact1 UNION ALL SELECT * FROM fact2)
