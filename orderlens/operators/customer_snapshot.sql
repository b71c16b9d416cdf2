-- Customer snapshot at ${as_of} with exact money, as lifetime totals left-joined to
-- three trailing-window totals (guests never match a window: their window figures are 0).
SELECT
  b.user_id,
  b.ltv_to_date,
  b.orders_to_date,
  b.last_order_date,
  b.loyal_orders_to_date,
  CAST(date_diff('day', b.last_order_date, DATE '${as_of}') AS INTEGER) AS days_since_last_order,
  COALESCE(w30.spend, 0) AS spend_last_30d,
  COALESCE(w30.orders, 0) AS orders_last_30d,
  COALESCE(w60.spend, 0) AS spend_last_60d,
  COALESCE(w60.orders, 0) AS orders_last_60d,
  COALESCE(w90.spend, 0) AS spend_last_90d,
  COALESCE(w90.orders, 0) AS orders_last_90d,
  CASE WHEN b.loyal_orders_to_date > 0 THEN 1 ELSE 0 END AS loyalty_flag
FROM (
  SELECT
    user_id,
    SUM(net_order_revenue) AS ltv_to_date,
    COUNT(*) AS orders_to_date,
    MAX(order_date) AS last_order_date,
    COUNT(*) FILTER (WHERE order_loyalty_flag = 1) AS loyal_orders_to_date
  FROM order_fact
  WHERE order_date <= DATE '${as_of}'
  GROUP BY user_id
) b
LEFT JOIN (
  SELECT user_id, SUM(net_order_revenue) AS spend, COUNT(*) AS orders FROM order_fact
  WHERE order_date BETWEEN DATE '${as_of}' - 30 AND DATE '${as_of}' GROUP BY user_id
) w30 ON b.user_id = w30.user_id
LEFT JOIN (
  SELECT user_id, SUM(net_order_revenue) AS spend, COUNT(*) AS orders FROM order_fact
  WHERE order_date BETWEEN DATE '${as_of}' - 60 AND DATE '${as_of}' GROUP BY user_id
) w60 ON b.user_id = w60.user_id
LEFT JOIN (
  SELECT user_id, SUM(net_order_revenue) AS spend, COUNT(*) AS orders FROM order_fact
  WHERE order_date BETWEEN DATE '${as_of}' - 90 AND DATE '${as_of}' GROUP BY user_id
) w90 ON b.user_id = w90.user_id
