-- needs: order_options
SELECT order_id, CAST(COALESCE(SUM(option_amount), 0) AS DOUBLE) AS option_revenue, CAST(MAX(is_discount) AS INTEGER) AS has_discount
FROM order_options
GROUP BY order_id
