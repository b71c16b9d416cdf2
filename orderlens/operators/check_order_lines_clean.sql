-- needs: order_lines
SELECT order_id, lineitem_id, user_id, restaurant_id, creation_ts, order_date, is_loyalty,
  CAST(item_amount AS DOUBLE) AS item_revenue
FROM order_lines
