-- needs: order_lines
SELECT order_id, lineitem_id, CAST(COUNT(*) AS BIGINT) AS item_rows,
  CAST(COUNT(DISTINCT (user_id, restaurant_id, creation_time_utc, is_loyalty, item_price, item_quantity, item_name)) AS BIGINT) AS distinct_rows,
  CAST(COALESCE(SUM(item_amount), 0) AS DOUBLE) AS item_revenue
FROM order_lines
GROUP BY order_id, lineitem_id
HAVING COUNT(*) > 1
