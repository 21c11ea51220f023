-- The catalogue after product change batches 1 and 2. Per product, the last change (by batch, then change id)
-- gives the values and the last insert or delete decides presence; without either, the base extract decides.
WITH bs AS (SELECT * FROM (VALUES (1), (2)) t(snapshot_batch)),
ch AS (SELECT DISTINCT change_id, batch_id, op, product_id, name, list_price FROM product_changes),
chb AS (SELECT bs.snapshot_batch, ch.* FROM bs JOIN ch ON ch.batch_id <= bs.snapshot_batch),
lastc AS (
  SELECT snapshot_batch, product_id, name, list_price FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_batch, product_id ORDER BY batch_id DESC, change_id DESC) AS rn
    FROM chb) WHERE rn = 1),
lastid AS (
  SELECT snapshot_batch, product_id, op FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_batch, product_id ORDER BY batch_id DESC, change_id DESC) AS rn
    FROM chb WHERE op IN ('I', 'D')) WHERE rn = 1),
base AS (SELECT bs.snapshot_batch, p.product_id, p.name, p.list_price FROM bs, src_product p),
ks AS (SELECT snapshot_batch, product_id FROM base UNION SELECT snapshot_batch, product_id FROM lastc)
SELECT CAST(ks.snapshot_batch AS INTEGER) AS snapshot_batch, ks.product_id,
       CASE WHEN lc.product_id IS NOT NULL THEN lc.name ELSE b.name END AS name,
       CASE WHEN lc.product_id IS NOT NULL THEN lc.list_price ELSE b.list_price END AS list_price
FROM ks
LEFT JOIN base b ON b.snapshot_batch = ks.snapshot_batch AND b.product_id = ks.product_id
LEFT JOIN lastc lc ON lc.snapshot_batch = ks.snapshot_batch AND lc.product_id = ks.product_id
LEFT JOIN lastid li ON li.snapshot_batch = ks.snapshot_batch AND li.product_id = ks.product_id
WHERE CASE WHEN li.op = 'I' THEN true WHEN li.op = 'D' THEN false ELSE b.product_id IS NOT NULL END
