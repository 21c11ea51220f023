-- First-draft date dimension: one row per online order.
SELECT CAST(row_number() OVER (ORDER BY sales_order_id) AS BIGINT) AS date_key,
       sales_order_id AS date_id,
       order_date AS order_date_sql,
       CAST(month(order_date) AS INTEGER) AS order_month_number,
       monthname(order_date) AS order_month_name
FROM src_order_header
WHERE online_order_flag
