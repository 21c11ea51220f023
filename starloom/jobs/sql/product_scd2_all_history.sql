-- The product dimension after both batches, each diffed against every version.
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
known_p1 AS (SELECT DISTINCT product_id FROM dim_p0),
clsa_p1 AS (
  SELECT product_id, 'new' AS change_class FROM snap_p1 WHERE product_id NOT IN (SELECT product_id FROM known_p1)
  UNION ALL
  SELECT product_id, 'deleted' FROM known_p1 WHERE product_id NOT IN (SELECT product_id FROM snap_p1)
  UNION ALL
  SELECT s.product_id, 'changed' FROM snap_p1 s
  WHERE s.product_id IN (SELECT product_id FROM known_p1)
    AND NOT EXISTS (SELECT 1 FROM dim_p0 d WHERE d.product_id = s.product_id
                    AND d.product_name IS NOT DISTINCT FROM s.product_name AND d.current_price IS NOT DISTINCT FROM s.current_price)),
newa_p1 AS (
  SELECT CAST((SELECT max(product_key) FROM dim_p0)
              + row_number() OVER (ORDER BY CASE c.change_class WHEN 'new' THEN 0 ELSE 1 END, c.product_id) AS BIGINT) AS product_key,
         s.product_id, s.product_name, s.current_price, TIMESTAMP '2013-12-31 01:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM clsa_p1 c JOIN snap_p1 s ON s.product_id = c.product_id
  WHERE c.change_class IN ('new', 'changed')),
dima_p1 AS (
  SELECT d.product_key, d.product_id, d.product_name, d.current_price, d.valid_from,
         CASE WHEN d.product_id IN (SELECT product_id FROM clsa_p1 WHERE change_class IN ('deleted', 'changed'))
              THEN TIMESTAMP '2013-12-31 00:00:00' ELSE d.valid_to END AS valid_to
  FROM dim_p0 d
  UNION ALL SELECT * FROM newa_p1),
known_p2 AS (SELECT DISTINCT product_id FROM dima_p1),
clsa_p2 AS (
  SELECT product_id, 'new' AS change_class FROM snap_p2 WHERE product_id NOT IN (SELECT product_id FROM known_p2)
  UNION ALL
  SELECT product_id, 'deleted' FROM known_p2 WHERE product_id NOT IN (SELECT product_id FROM snap_p2)
  UNION ALL
  SELECT s.product_id, 'changed' FROM snap_p2 s
  WHERE s.product_id IN (SELECT product_id FROM known_p2)
    AND NOT EXISTS (SELECT 1 FROM dima_p1 d WHERE d.product_id = s.product_id
                    AND d.product_name IS NOT DISTINCT FROM s.product_name AND d.current_price IS NOT DISTINCT FROM s.current_price)),
newa_p2 AS (
  SELECT CAST((SELECT max(product_key) FROM dima_p1)
              + row_number() OVER (ORDER BY CASE c.change_class WHEN 'new' THEN 0 ELSE 1 END, c.product_id) AS BIGINT) AS product_key,
         s.product_id, s.product_name, s.current_price, TIMESTAMP '2014-03-31 01:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM clsa_p2 c JOIN snap_p2 s ON s.product_id = c.product_id
  WHERE c.change_class IN ('new', 'changed')),
dima_p2 AS (
  SELECT d.product_key, d.product_id, d.product_name, d.current_price, d.valid_from,
         CASE WHEN d.product_id IN (SELECT product_id FROM clsa_p2 WHERE change_class IN ('deleted', 'changed'))
              THEN TIMESTAMP '2014-03-31 00:00:00' ELSE d.valid_to END AS valid_to
  FROM dima_p1 d
  UNION ALL SELECT * FROM newa_p2)
SELECT * FROM dima_p2
