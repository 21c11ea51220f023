-- Online orders that reached the extract after the load covering their order day had run.
WITH w AS (
  SELECT sales_order_id, order_date, modified_date,
         CASE WHEN CAST(order_date AS DATE) <= DATE '2013-12-31' THEN DATE '2013-12-31'
              WHEN CAST(order_date AS DATE) <= DATE '2014-03-31' THEN DATE '2014-03-31'
              WHEN CAST(order_date AS DATE) <= DATE '2014-06-30' THEN DATE '2014-06-30' END AS window_end
  FROM src_order_header WHERE online_order_flag),
lines AS (SELECT DISTINCT sales_order_detail_id, sales_order_id FROM src_order_detail)
SELECT w.sales_order_id, w.order_date, w.modified_date, w.window_end,
       CAST((SELECT count(*) FROM lines l WHERE l.sales_order_id = w.sales_order_id) AS BIGINT) AS line_count
FROM w
WHERE w.window_end IS NOT NULL AND w.modified_date >= CAST(w.window_end + INTERVAL 1 DAY AS TIMESTAMP)
