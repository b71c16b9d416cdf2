-- Cumulative location performance at ${as_of}, exact revenue.
SELECT
  restaurant_id,
  SUM(net_order_revenue) AS revenue,
  COUNT(*) AS orders,
  AVG(order_loyalty_flag) AS loyalty_order_share,
  COUNT(*) FILTER (WHERE has_discount = 1) AS discounted
FROM order_fact
WHERE order_date <= DATE '${as_of}'
GROUP BY restaurant_id
