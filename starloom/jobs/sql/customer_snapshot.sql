-- Private buyers before any customer change batch, after batch 1 and after batch 2. A changed account takes its
-- state and names from its last change; an account never changed needs its person for the names.
WITH bs AS (SELECT * FROM (VALUES (0), (1), (2)) t(snapshot_batch)),
ch AS (SELECT DISTINCT change_id, batch_id, op, customer_id, person_id, store_id, first_name, last_name FROM customer_changes),
chb AS (SELECT bs.snapshot_batch, ch.* FROM bs JOIN ch ON ch.batch_id <= bs.snapshot_batch),
lastc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_batch, customer_id ORDER BY batch_id DESC, change_id DESC) AS rn
    FROM chb) WHERE rn = 1),
lastid AS (
  SELECT snapshot_batch, customer_id, op FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_batch, customer_id ORDER BY batch_id DESC, change_id DESC) AS rn
    FROM chb WHERE op IN ('I', 'D')) WHERE rn = 1),
base AS (SELECT bs.snapshot_batch, c.customer_id, c.person_id, c.store_id FROM bs, src_customer c),
ks AS (SELECT snapshot_batch, customer_id FROM base UNION SELECT snapshot_batch, customer_id FROM lastc),
acct AS (
  SELECT ks.snapshot_batch, ks.customer_id,
         lc.customer_id IS NOT NULL AS changed,
         CASE WHEN lc.customer_id IS NOT NULL THEN lc.person_id ELSE b.person_id END AS person_id,
         CASE WHEN lc.customer_id IS NOT NULL THEN lc.store_id ELSE b.store_id END AS store_id,
         lc.first_name, lc.last_name
  FROM ks
  LEFT JOIN base b ON b.snapshot_batch = ks.snapshot_batch AND b.customer_id = ks.customer_id
  LEFT JOIN lastc lc ON lc.snapshot_batch = ks.snapshot_batch AND lc.customer_id = ks.customer_id
  LEFT JOIN lastid li ON li.snapshot_batch = ks.snapshot_batch AND li.customer_id = ks.customer_id
  WHERE CASE WHEN li.op = 'I' THEN true WHEN li.op = 'D' THEN false ELSE b.customer_id IS NOT NULL END)
SELECT CAST(a.snapshot_batch AS INTEGER) AS snapshot_batch, a.customer_id,
       CASE WHEN a.changed THEN a.first_name ELSE p.first_name END AS first_name,
       CASE WHEN a.changed THEN a.last_name ELSE p.last_name END AS last_name
FROM acct a
LEFT JOIN src_person p ON p.business_entity_id = a.person_id
WHERE a.person_id IS NOT NULL AND a.store_id IS NULL AND (a.changed OR p.business_entity_id IS NOT NULL)
