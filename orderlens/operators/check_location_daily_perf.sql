-- needs: order_lines, order_options, order_fact, location_perf
SELECT restaurant_id, CAST(revenue AS DOUBLE) AS revenue_to_date, CAST(orders AS BIGINT) AS orders_to_date,
  CAST(revenue AS DOUBLE) / orders AS aov_to_date, CAST(loyalty_order_share AS DOUBLE) AS loyalty_order_share,
  CAST(discounted AS BIGINT) AS discounted_orders_to_date, DATE '${as_of}' AS as_of_date
FROM location_perf
