-- needs: order_lines, order_options, order_fact, as_of_dates=as_of_range
SELECT 'fact_order_revenue' AS dataset, d.as_of_date, CAST((SELECT COUNT(*) FROM order_fact) AS BIGINT) AS row_count FROM as_of_dates d
UNION ALL
SELECT 'customer_daily_snapshot', d.as_of_date, CAST(COUNT(DISTINCT f.user_id) + MAX(CASE WHEN f.user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM as_of_dates d JOIN order_fact f ON f.order_date <= d.as_of_date GROUP BY d.as_of_date
UNION ALL
SELECT 'customer_rfm_daily', d.as_of_date, CAST(COUNT(DISTINCT f.user_id) + MAX(CASE WHEN f.user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM as_of_dates d JOIN order_fact f ON f.order_date <= d.as_of_date GROUP BY d.as_of_date
UNION ALL
SELECT 'location_daily_perf', d.as_of_date, CAST(COUNT(DISTINCT f.restaurant_id) + MAX(CASE WHEN f.restaurant_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM as_of_dates d JOIN order_fact f ON f.order_date <= d.as_of_date GROUP BY d.as_of_date
