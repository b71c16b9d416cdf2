-- needs: order_lines, order_options, order_fact
SELECT day_type, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS days, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(SUM(net_order_revenue) AS DOUBLE) AS revenue, CAST(SUM(net_order_revenue) AS DOUBLE) / COUNT(*) AS aov,
  CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT order_date) AS orders_per_day
FROM (
  SELECT f.*, CASE WHEN d.date_key IS NULL THEN 'not_in_calendar' WHEN d.is_holiday THEN 'holiday'
                   WHEN d.is_weekend THEN 'weekend' ELSE 'weekday' END AS day_type
  FROM order_fact f LEFT JOIN date_dim d ON f.order_date = d.date_key
  WHERE f.order_date <= DATE '${as_of}'
)
GROUP BY day_type
