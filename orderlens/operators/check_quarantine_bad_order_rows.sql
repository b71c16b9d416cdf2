-- needs: 
SELECT order_id, lineitem_id, user_id, restaurant_id, creation_time_utc, is_loyalty, item_price, item_quantity, item_name,
  CASE
    WHEN order_id IS NULL THEN 'missing_order_id'
    WHEN lineitem_id IS NULL THEN 'missing_lineitem_id'
    ELSE 'bad_time'
  END AS reason
FROM order_items
WHERE order_id IS NULL OR lineitem_id IS NULL
   OR NOT COALESCE(regexp_full_match(creation_time_utc, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?'), FALSE)
   OR TRY_CAST(CASE WHEN regexp_matches(creation_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN creation_time_utc
                    ELSE creation_time_utc || 'Z' END AS TIMESTAMPTZ) IS NULL
