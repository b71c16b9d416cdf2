-- RFM metrics of customers with an id; the guest pseudo-customer is left out.
SELECT
  user_id,
  days_since_last_order AS recency_days,
  CAST(orders_last_90d AS BIGINT) AS frequency_90d,
  CAST(spend_last_90d AS DOUBLE) AS monetary_90d,
  loyalty_flag
FROM customer_snapshot
WHERE user_id IS NOT NULL
