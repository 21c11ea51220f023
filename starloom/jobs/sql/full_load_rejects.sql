WITH customers AS (
    SELECT c.customer_id, row_number() OVER (ORDER BY c.customer_id) AS individual_customer_key
    FROM src_customer c JOIN src_person p ON p.business_entity_id = c.person_id
    WHERE c.store_id IS NULL
), products AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM src_product
), lines AS (
    SELECT DISTINCT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total FROM src_order_detail
), staged AS (
    SELECT o.sales_order_id, l.sales_order_detail_id, l.product_id AS line_product_id, o.customer_id, o.order_date,
        CASE WHEN o.order_date::date BETWEEN DATE '2010-01-01' AND DATE '2039-12-31'
            THEN date_diff('day', DATE '2010-01-01', o.order_date::date) + 1 END AS date_key,
        c.individual_customer_key, p.product_key, l.order_qty, l.line_total
    FROM src_order_header o
    LEFT JOIN lines l USING (sales_order_id)
    LEFT JOIN customers c USING (customer_id)
    LEFT JOIN products p ON p.product_id = l.product_id
    WHERE o.online_order_flag
)
SELECT sales_order_id, sales_order_detail_id, line_product_id, customer_id, order_date, date_key, individual_customer_key, product_key
FROM staged
WHERE date_key IS NULL OR individual_customer_key IS NULL OR product_key IS NULL OR order_qty IS NULL OR line_total IS NULL
