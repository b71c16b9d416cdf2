-- needs: order_lines, order_options, order_fact, as_of_dates=as_of_range
SELECT f.restaurant_id, CAST(SUM(f.net_order_revenue) AS DOUBLE) AS revenue_to_date, CAST(COUNT(*) AS BIGINT) AS orders_to_date,
  CAST(SUM(f.net_order_revenue) AS DOUBLE) / COUNT(*) AS aov_to_date, CAST(AVG(f.order_loyalty_flag) AS DOUBLE) AS loyalty_order_share,
  CAST(COUNT(*) FILTER (WHERE f.has_discount = 1) AS BIGINT) AS discounted_orders_to_date, d.as_of_date
FROM as_of_dates d
JOIN order_fact f ON f.order_date <= d.as_of_date
GROUP BY d.as_of_date, f.restaurant_id
