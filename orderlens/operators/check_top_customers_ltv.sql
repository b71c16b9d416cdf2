-- needs: order_lines, order_options, order_fact, customer_snapshot
SELECT user_id, CAST(ltv_to_date AS DOUBLE) AS ltv_to_date, CAST(orders_to_date AS BIGINT) AS orders_to_date,
  last_order_date, CAST(loyalty_flag AS INTEGER) AS loyalty_flag
FROM customer_snapshot
ORDER BY ltv_to_date DESC, user_id ASC NULLS LAST
LIMIT ${k}
