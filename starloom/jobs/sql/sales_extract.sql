-- Online orders with their distinct lines by left joins; product_id only when the catalogue holds it.
WITH lines AS (SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total FROM src_order_detail)
SELECT h.sales_order_id, l.sales_order_detail_id, h.customer_id, CAST(h.order_date AS DATE) AS order_day,
       l.product_id AS line_product_id, p.product_id, l.order_qty, l.line_total
FROM src_order_header h
LEFT JOIN lines l ON l.sales_order_id = h.sales_order_id
LEFT JOIN src_product p ON p.product_id = l.product_id
WHERE h.online_order_flag
