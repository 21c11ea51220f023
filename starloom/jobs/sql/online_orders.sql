-- Orders whose online flag is true; false and unknown flags are left out.
SELECT sales_order_id, order_date, customer_id, modified_date
FROM src_order_header
WHERE online_order_flag
