WITH basket AS (
    SELECT DISTINCT l.sales_order_id, l.product_id
    FROM src_order_detail l
    JOIN src_order_header o ON o.sales_order_id = l.sales_order_id AND o.online_order_flag
    WHERE l.product_id IN (SELECT product_id FROM src_product)
), counts AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders
    FROM basket a JOIN basket b ON a.sales_order_id = b.sales_order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_product_id) AS rank FROM counts
)
SELECT product_id, rank::int AS rank, other_product_id, orders FROM ranked WHERE rank <= 10
