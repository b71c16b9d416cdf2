-- needs: order_lines, order_options, order_fact
, orders_to_date AS (SELECT * FROM order_fact WHERE order_date <= DATE '${as_of}'),
labelled AS (
  SELECT DISTINCT o.order_id, p.option_name AS promotion, p.order_id IS NOT NULL AS discounted
  FROM orders_to_date o LEFT JOIN (
    SELECT * FROM order_item_options WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL AND option_price < 0
  ) p ON o.order_id = p.order_id
),
given AS (
  SELECT option_name AS promotion, -SUM(COALESCE(option_price * option_quantity, 0)) AS amount
  FROM order_item_options
  WHERE lineitem_id IS NOT NULL AND option_price < 0 AND order_id IN (SELECT order_id FROM orders_to_date)
  GROUP BY option_name
),
marked AS (
  SELECT o.*, user_id IS NOT NULL AND order_date <= DATE '${as_of}' - 30 AS due,
    EXISTS (SELECT 1 FROM orders_to_date n WHERE n.user_id = o.user_id AND n.order_date BETWEEN o.order_date + 1 AND o.order_date + 30) AS again
  FROM orders_to_date o
)
SELECT CAST(l.discounted AS INTEGER) AS has_discount, l.promotion, COUNT(*) AS orders, CAST(SUM(m.net_order_revenue) AS DOUBLE) AS revenue,
  CASE WHEN l.discounted THEN CAST((SELECT amount FROM given g WHERE g.promotion IS NOT DISTINCT FROM l.promotion) AS DOUBLE) ELSE 0 END AS discount_given,
  COUNT(*) FILTER (m.due) AS due_orders, COUNT(*) FILTER (m.due AND m.again) AS returned_orders,
  COUNT(*) FILTER (m.due AND m.again) / NULLIF(COUNT(*) FILTER (m.due), 0) AS return_rate
FROM labelled l JOIN marked m ON l.order_id = m.order_id
GROUP BY l.discounted, l.promotion
