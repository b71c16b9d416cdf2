-- needs: order_lines, order_options, order_fact, customer_snapshot
SELECT user_id, CAST(ltv_to_date AS DOUBLE) AS ltv_to_date, CAST(orders_to_date AS BIGINT) AS orders_to_date,
  last_order_date, CAST(loyal_orders_to_date AS BIGINT) AS loyal_orders_to_date, days_since_last_order,
  CAST(spend_last_30d AS DOUBLE) AS spend_last_30d, CAST(orders_last_30d AS BIGINT) AS orders_last_30d,
  CAST(spend_last_60d AS DOUBLE) AS spend_last_60d, CAST(orders_last_60d AS BIGINT) AS orders_last_60d,
  CAST(spend_last_90d AS DOUBLE) AS spend_last_90d, CAST(orders_last_90d AS BIGINT) AS orders_last_90d,
  CAST(loyalty_flag AS INTEGER) AS loyalty_flag, DATE '${as_of}' AS as_of_date
FROM customer_snapshot
