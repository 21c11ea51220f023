-- The customer dimension after both batches, each diffed against every version.
WITH ch_c1 AS (SELECT DISTINCT change_id, batch_id, op, customer_id, person_id, store_id, first_name, last_name FROM customer_changes WHERE batch_id <= 1),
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
known_c1 AS (SELECT DISTINCT individual_customer_id FROM dim_c0),
clsa_c1 AS (
  SELECT individual_customer_id, 'new' AS change_class FROM snap_c1 WHERE individual_customer_id NOT IN (SELECT individual_customer_id FROM known_c1)
  UNION ALL
  SELECT individual_customer_id, 'deleted' FROM known_c1 WHERE individual_customer_id NOT IN (SELECT individual_customer_id FROM snap_c1)
  UNION ALL
  SELECT s.individual_customer_id, 'changed' FROM snap_c1 s
  WHERE s.individual_customer_id IN (SELECT individual_customer_id FROM known_c1)
    AND NOT EXISTS (SELECT 1 FROM dim_c0 d WHERE d.individual_customer_id = s.individual_customer_id
                    AND d.first_name IS NOT DISTINCT FROM s.first_name AND d.last_name IS NOT DISTINCT FROM s.last_name)),
newa_c1 AS (
  SELECT CAST((SELECT max(individual_customer_key) FROM dim_c0)
              + row_number() OVER (ORDER BY CASE c.change_class WHEN 'new' THEN 0 ELSE 1 END, c.individual_customer_id) AS BIGINT) AS individual_customer_key,
         s.individual_customer_id, s.first_name, s.last_name, TIMESTAMP '2013-12-31 01:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM clsa_c1 c JOIN snap_c1 s ON s.individual_customer_id = c.individual_customer_id
  WHERE c.change_class IN ('new', 'changed')),
dima_c1 AS (
  SELECT d.individual_customer_key, d.individual_customer_id, d.first_name, d.last_name, d.valid_from,
         CASE WHEN d.individual_customer_id IN (SELECT individual_customer_id FROM clsa_c1 WHERE change_class IN ('deleted', 'changed'))
              THEN TIMESTAMP '2013-12-31 00:00:00' ELSE d.valid_to END AS valid_to
  FROM dim_c0 d
  UNION ALL SELECT * FROM newa_c1),
known_c2 AS (SELECT DISTINCT individual_customer_id FROM dima_c1),
clsa_c2 AS (
  SELECT individual_customer_id, 'new' AS change_class FROM snap_c2 WHERE individual_customer_id NOT IN (SELECT individual_customer_id FROM known_c2)
  UNION ALL
  SELECT individual_customer_id, 'deleted' FROM known_c2 WHERE individual_customer_id NOT IN (SELECT individual_customer_id FROM snap_c2)
  UNION ALL
  SELECT s.individual_customer_id, 'changed' FROM snap_c2 s
  WHERE s.individual_customer_id IN (SELECT individual_customer_id FROM known_c2)
    AND NOT EXISTS (SELECT 1 FROM dima_c1 d WHERE d.individual_customer_id = s.individual_customer_id
                    AND d.first_name IS NOT DISTINCT FROM s.first_name AND d.last_name IS NOT DISTINCT FROM s.last_name)),
newa_c2 AS (
  SELECT CAST((SELECT max(individual_customer_key) FROM dima_c1)
              + row_number() OVER (ORDER BY CASE c.change_class WHEN 'new' THEN 0 ELSE 1 END, c.individual_customer_id) AS BIGINT) AS individual_customer_key,
         s.individual_customer_id, s.first_name, s.last_name, TIMESTAMP '2014-03-31 01:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM clsa_c2 c JOIN snap_c2 s ON s.individual_customer_id = c.individual_customer_id
  WHERE c.change_class IN ('new', 'changed')),
dima_c2 AS (
  SELECT d.individual_customer_key, d.individual_customer_id, d.first_name, d.last_name, d.valid_from,
         CASE WHEN d.individual_customer_id IN (SELECT individual_customer_id FROM clsa_c2 WHERE change_class IN ('deleted', 'changed'))
              THEN TIMESTAMP '2014-03-31 00:00:00' ELSE d.valid_to END AS valid_to
  FROM dima_c1 d
  UNION ALL SELECT * FROM newa_c2)
SELECT * FROM dima_c2
