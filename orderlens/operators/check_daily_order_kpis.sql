-- needs: order_lines, order_options, order_fact
SELECT order_date, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(net_order_revenue) AS DOUBLE) AS revenue,
  CAST(SUM(net_order_revenue) AS DOUBLE) / COUNT(*) AS aov
FROM order_fact
GROUP BY order_date
