-- needs: order_lines, order_options, order_fact
SELECT CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month, CAST(COUNT(*) AS BIGINT) AS customers,
  CAST(COUNT(*) FILTER (WHERE recent > 0) AS BIGINT) AS active_customers, CAST(SUM(orders) AS BIGINT) AS orders_to_date,
  CAST(SUM(revenue) AS DOUBLE) AS revenue_to_date,
  CAST(COUNT(*) FILTER (WHERE recent > 0) AS DOUBLE) / COUNT(*) AS active_share
FROM (
  SELECT user_id, MIN(order_date) AS first_order_date, COUNT(*) AS orders, SUM(net_order_revenue) AS revenue,
         COUNT(*) FILTER (WHERE order_date >= DATE '${as_of}' - ${active_days}) AS recent
  FROM order_fact
  WHERE order_date <= DATE '${as_of}' AND user_id IS NOT NULL
  GROUP BY user_id
)
GROUP BY 1
