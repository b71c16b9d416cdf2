-- needs: order_lines
SELECT order_id, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_ids, CAST(COUNT(DISTINCT restaurant_id) AS BIGINT) AS restaurant_ids,
  MIN(user_id) AS kept_user_id, MIN(restaurant_id) AS kept_restaurant_id
FROM order_lines
GROUP BY order_id
HAVING COUNT(DISTINCT user_id) > 1 OR COUNT(DISTINCT restaurant_id) > 1
