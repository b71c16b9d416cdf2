-- Customer snapshots at every as-of date, by a range join of dates and orders.
SELECT
  d.as_of_date,
  f.user_id,
  SUM(f.net_order_revenue) AS ltv_to_date,
  COUNT(*) AS orders_to_date,
  MAX(f.order_date) AS last_order_date,
  COUNT(*) FILTER (WHERE f.order_loyalty_flag = 1) AS loyal_orders_to_date,
  CAST(date_diff('day', MAX(f.order_date), d.as_of_date) AS INTEGER) AS days_since_last_order,
  COALESCE(SUM(f.net_order_revenue) FILTER (WHERE f.user_id IS NOT NULL AND f.order_date >= d.as_of_date - 30), 0) AS spend_last_30d,
  COUNT(*) FILTER (WHERE f.user_id IS NOT NULL AND f.order_date >= d.as_of_date - 30) AS orders_last_30d,
  COALESCE(SUM(f.net_order_revenue) FILTER (WHERE f.user_id IS NOT NULL AND f.order_date >= d.as_of_date - 60), 0) AS spend_last_60d,
  COUNT(*) FILTER (WHERE f.user_id IS NOT NULL AND f.order_date >= d.as_of_date - 60) AS orders_last_60d,
  COALESCE(SUM(f.net_order_revenue) FILTER (WHERE f.user_id IS NOT NULL AND f.order_date >= d.as_of_date - 90), 0) AS spend_last_90d,
  COUNT(*) FILTER (WHERE f.user_id IS NOT NULL AND f.order_date >= d.as_of_date - 90) AS orders_last_90d,
  CASE WHEN COUNT(*) FILTER (WHERE f.order_loyalty_flag = 1) > 0 THEN 1 ELSE 0 END AS loyalty_flag
FROM as_of_dates d
JOIN order_fact f ON f.order_date <= d.as_of_date
GROUP BY d.as_of_date, f.user_id
