-- Line ids delivered more than once.
SELECT sales_order_detail_id, CAST(count(*) AS BIGINT) AS copies
FROM src_order_detail GROUP BY sales_order_detail_id HAVING count(*) >= 2
