-- needs: order_lines
SELECT order_id, MIN(user_id) AS user_id, MIN(restaurant_id) AS restaurant_id, MIN(order_date) AS order_date,
  CAST(MAX(CAST(is_loyalty AS INTEGER)) AS INTEGER) AS order_loyalty_flag,
  CAST(COALESCE(SUM(item_amount), 0) AS DOUBLE) AS gross_item_revenue,
  CAST(COUNT(DISTINCT lineitem_id) AS BIGINT) AS lineitems_count
FROM order_lines
GROUP BY order_id
