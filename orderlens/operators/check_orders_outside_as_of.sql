-- needs: order_lines, order_options, order_fact
SELECT order_id, order_date, user_id, restaurant_id, CAST(net_order_revenue AS DOUBLE) AS net_order_revenue,
  CASE WHEN order_date IS NULL THEN 'undated' ELSE 'after_as_of' END AS reason
FROM order_fact
WHERE order_date IS NULL OR order_date > DATE '${as_of}'
