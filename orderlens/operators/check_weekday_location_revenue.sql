-- needs: order_lines, order_options, order_fact
SELECT f.restaurant_id, d.day_of_week, d.day_name, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(SUM(f.net_order_revenue) AS DOUBLE) AS revenue, CAST(SUM(f.net_order_revenue) AS DOUBLE) / COUNT(*) AS aov
FROM order_fact f LEFT JOIN date_dim d ON f.order_date = d.date_key
WHERE f.order_date <= DATE '${as_of}'
GROUP BY f.restaurant_id, d.day_of_week, d.day_name
