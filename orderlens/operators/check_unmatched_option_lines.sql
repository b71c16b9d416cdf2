-- needs: order_lines, order_options
SELECT o.order_id, o.lineitem_id, CAST(COUNT(*) AS BIGINT) AS option_rows,
  CAST(COALESCE(SUM(o.option_amount), 0) AS DOUBLE) AS option_revenue
FROM order_options o
WHERE o.order_id IN (SELECT order_id FROM order_lines)
  AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id AND l.lineitem_id = o.lineitem_id)
GROUP BY o.order_id, o.lineitem_id
