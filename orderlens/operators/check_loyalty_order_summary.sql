-- needs: order_lines, order_options, order_fact
SELECT CAST(order_loyalty_flag AS INTEGER) AS order_loyalty_flag, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(net_order_revenue) AS DOUBLE) AS revenue,
  CAST(SUM(net_order_revenue) AS DOUBLE) / COUNT(*) AS aov,
  CAST(COUNT(*) FILTER (WHERE has_discount = 1) AS BIGINT) AS discounted_orders
FROM order_fact
GROUP BY order_loyalty_flag
