-- needs: order_lines, order_options, order_fact
, weekly AS (
  SELECT f.restaurant_id,
         CAST(f.order_date - CAST(d.day_of_week - 1 AS INTEGER) AS DATE) AS week_start,
         MAX(d.week_of_year) AS week_of_year,
         COUNT(*) AS orders,
         SUM(f.net_order_revenue) AS revenue
  FROM order_fact f LEFT JOIN date_dim d ON f.order_date = d.date_key
  WHERE f.order_date <= DATE '${as_of}'
  GROUP BY 1, 2
)
SELECT w.restaurant_id, w.week_start, w.week_of_year, CAST(w.orders AS BIGINT) AS orders,
  CAST(w.revenue AS DOUBLE) AS revenue, CAST(w.revenue AS DOUBLE) / w.orders AS aov,
  CAST(p.revenue AS DOUBLE) AS previous_week_revenue,
  CAST(w.revenue - p.revenue AS DOUBLE) AS revenue_change
FROM weekly w
LEFT JOIN weekly p
  ON p.restaurant_id IS NOT DISTINCT FROM w.restaurant_id AND p.week_start = w.week_start - 7
