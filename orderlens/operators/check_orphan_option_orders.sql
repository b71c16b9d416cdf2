-- needs: order_lines, order_options
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS option_rows, CAST(COALESCE(SUM(option_amount), 0) AS DOUBLE) AS option_revenue,
  CAST(MAX(is_discount) AS INTEGER) AS has_discount
FROM order_options
WHERE order_id NOT IN (SELECT order_id FROM order_lines)
GROUP BY order_id
