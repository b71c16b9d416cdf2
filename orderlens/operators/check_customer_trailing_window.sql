-- needs: order_lines, order_options, order_fact
SELECT user_id, CAST(${days} AS INTEGER) AS window_days, CAST(SUM(net_order_revenue) AS DOUBLE) AS spend,
  CAST(COUNT(*) AS BIGINT) AS orders
FROM order_fact
WHERE order_date BETWEEN DATE '${as_of}' - ${days} AND DATE '${as_of}'
GROUP BY user_id
