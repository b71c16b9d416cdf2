-- needs: order_lines, order_options, order_fact
SELECT user_id, CAST(SUM(net_order_revenue) AS DOUBLE) AS ltv_to_date, CAST(COUNT(*) AS BIGINT) AS orders_to_date,
  MAX(order_date) AS last_order_date, CAST(COUNT(*) FILTER (WHERE order_loyalty_flag = 1) AS BIGINT) AS loyal_orders_to_date,
  DATE '${as_of}' AS as_of_date
FROM order_fact
WHERE order_date <= DATE '${as_of}'
GROUP BY user_id
