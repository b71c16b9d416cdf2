-- needs: order_lines, order_options, order_fact
SELECT 'fact_order_revenue' AS dataset, DATE '${as_of}' AS as_of_date, CAST(COUNT(*) AS BIGINT) AS row_count FROM order_fact
UNION ALL
SELECT 'customer_daily_snapshot', DATE '${as_of}', CAST(COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM order_fact WHERE order_date <= DATE '${as_of}'
UNION ALL
SELECT 'customer_rfm_daily', DATE '${as_of}', CAST(COUNT(DISTINCT user_id) + MAX(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM order_fact WHERE order_date <= DATE '${as_of}'
UNION ALL
SELECT 'location_daily_perf', DATE '${as_of}', CAST(COUNT(DISTINCT restaurant_id) + MAX(CASE WHEN restaurant_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM order_fact WHERE order_date <= DATE '${as_of}'
