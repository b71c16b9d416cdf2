-- needs: order_lines, order_options, order_fact, as_of_dates=as_of_pair, customer_snapshots
SELECT b.user_id,
  CAST(b.ltv_to_date - COALESCE(a.ltv_to_date, 0) AS DOUBLE) AS ltv_change,
  CAST(b.orders_to_date - COALESCE(a.orders_to_date, 0) AS BIGINT) AS orders_change,
  CAST(b.spend_last_90d - COALESCE(a.spend_last_90d, 0) AS DOUBLE) AS spend_90d_change,
  a.orders_to_date IS NULL AS new_customer
FROM (SELECT * FROM customer_snapshots WHERE as_of_date = DATE '${second}') b
LEFT JOIN (SELECT * FROM customer_snapshots WHERE as_of_date = DATE '${first}') a ON a.user_id IS NOT DISTINCT FROM b.user_id
