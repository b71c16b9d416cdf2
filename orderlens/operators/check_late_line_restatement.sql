-- needs: order_lines, order_options, order_fact
, early_lines AS (
  SELECT * FROM order_lines WHERE order_date <= DATE '${first}'
), early_options AS (
  SELECT * FROM order_options
  WHERE order_id IN (
    SELECT order_id FROM order_items
    WHERE order_id IS NOT NULL
      AND CAST(timezone('UTC', CASE
        WHEN regexp_full_match(creation_time_utc, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
        THEN TRY_CAST(CASE WHEN regexp_matches(creation_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN creation_time_utc
                           ELSE creation_time_utc || 'Z' END AS TIMESTAMPTZ)
      END) AS DATE) <= DATE '${first}'
  )
), early_fact AS (
  SELECT i.*, COALESCE(o.option_revenue, 0) AS option_revenue, COALESCE(o.has_discount, 0) AS has_discount,
         i.gross_item_revenue + COALESCE(o.option_revenue, 0) AS net_order_revenue
  FROM (
    SELECT order_id, MIN(user_id) AS user_id, MIN(restaurant_id) AS restaurant_id, MIN(order_date) AS order_date,
           MAX(CAST(is_loyalty AS INTEGER)) AS order_loyalty_flag, COALESCE(SUM(item_amount), 0) AS gross_item_revenue,
           COUNT(DISTINCT lineitem_id) AS lineitems_count
    FROM early_lines GROUP BY order_id
  ) i
  LEFT JOIN (
    SELECT order_id, SUM(option_amount) AS option_revenue, MAX(is_discount) AS has_discount FROM early_options GROUP BY order_id
  ) o ON i.order_id = o.order_id
)
SELECT a.order_id,
  CASE WHEN b.order_id IS NULL THEN 'new' ELSE 'restated' END AS change,
  b.order_date AS order_date_before,
  a.order_date AS order_date_after,
  CAST(b.net_order_revenue AS DOUBLE) AS net_before,
  CAST(a.net_order_revenue AS DOUBLE) AS net_after
FROM order_fact a
LEFT JOIN early_fact b ON a.order_id = b.order_id
WHERE b.order_id IS NULL
   OR a.user_id IS DISTINCT FROM b.user_id
   OR a.restaurant_id IS DISTINCT FROM b.restaurant_id
   OR a.order_date IS DISTINCT FROM b.order_date
   OR a.order_loyalty_flag IS DISTINCT FROM b.order_loyalty_flag
   OR a.gross_item_revenue IS DISTINCT FROM b.gross_item_revenue
   OR a.lineitems_count IS DISTINCT FROM b.lineitems_count
   OR a.option_revenue IS DISTINCT FROM b.option_revenue
   OR a.has_discount IS DISTINCT FROM b.has_discount
   OR a.net_order_revenue IS DISTINCT FROM b.net_order_revenue
