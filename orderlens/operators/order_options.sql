-- Options with both keys and their exact amount.
SELECT
  order_id,
  lineitem_id,
  option_price,
  CAST(option_price AS DECIMAL(18, 2)) * CAST(option_quantity AS DECIMAL(18, 0)) AS option_amount,
  CASE WHEN option_price < 0 THEN 1 ELSE 0 END AS is_discount
FROM order_item_options
WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL
