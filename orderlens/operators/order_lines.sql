-- Order lines with both keys, the creation time read as UTC (NULL when unreadable),
-- the UTC order date and the exact line amount.
SELECT
  order_id,
  lineitem_id,
  user_id,
  restaurant_id,
  creation_time_utc,
  timezone('UTC', CASE
    WHEN regexp_full_match(creation_time_utc, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
    THEN TRY_CAST(CASE WHEN regexp_matches(creation_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN creation_time_utc
                       ELSE creation_time_utc || 'Z' END AS TIMESTAMPTZ)
  END) AS creation_ts,
  CAST(creation_ts AS DATE) AS order_date,
  is_loyalty,
  CAST(item_price AS DECIMAL(18, 2)) * CAST(item_quantity AS DECIMAL(18, 0)) AS item_amount,
  item_price,
  item_quantity,
  item_name
FROM order_items
WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL
