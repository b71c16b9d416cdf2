-- needs: order_lines
, held AS (
  SELECT DISTINCT order_id, lower(trim(item_name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS item
  FROM order_lines WHERE item_quantity >= 1
    AND trim(item_name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> ''
),
single AS (SELECT item, COUNT(*) AS n FROM held GROUP BY item),
pair AS (
  SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS n
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.item < b.item
  GROUP BY a.item, b.item
)
SELECT item_a, item_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b, p.n / a.n AS confidence_ab, p.n / b.n AS confidence_ba,
  CAST(p.n AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pair p JOIN single a ON a.item = p.item_a JOIN single b ON b.item = p.item_b
