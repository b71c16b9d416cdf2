-- needs: order_lines, order_options, order_fact
SELECT order_id, user_id, restaurant_id, order_date, CAST(order_loyalty_flag AS INTEGER) AS order_loyalty_flag,
  CAST(gross_item_revenue AS DOUBLE) AS gross_item_revenue, CAST(lineitems_count AS BIGINT) AS lineitems_count,
  CAST(option_revenue AS DOUBLE) AS option_revenue, CAST(has_discount AS INTEGER) AS has_discount,
  CAST(net_order_revenue AS DOUBLE) AS net_order_revenue, DATE '${as_of}' AS as_of_date
FROM order_fact
