-- One row per order with exact money: item roll-up left-joined to the option roll-up.
SELECT
  i.order_id,
  i.user_id,
  i.restaurant_id,
  i.order_date,
  i.order_loyalty_flag,
  i.gross_item_revenue,
  i.lineitems_count,
  COALESCE(o.option_revenue, 0) AS option_revenue,
  COALESCE(o.has_discount, 0) AS has_discount,
  i.gross_item_revenue + COALESCE(o.option_revenue, 0) AS net_order_revenue
FROM (
  SELECT
    order_id,
    MIN(user_id) AS user_id,
    MIN(restaurant_id) AS restaurant_id,
    MIN(order_date) AS order_date,
    MAX(CAST(is_loyalty AS INTEGER)) AS order_loyalty_flag,
    COALESCE(SUM(item_amount), 0) AS gross_item_revenue,
    COUNT(DISTINCT lineitem_id) AS lineitems_count
  FROM order_lines
  GROUP BY order_id
) i
LEFT JOIN (
  SELECT order_id, SUM(option_amount) AS option_revenue, MAX(is_discount) AS has_discount
  FROM order_options
  GROUP BY order_id
) o ON i.order_id = o.order_id
