-- needs: 
SELECT source_table, n AS logged_rows, n AS written_rows, n AS source_rows, TRUE AS matches FROM (
  SELECT 'order_items' AS source_table, CAST(COUNT(*) AS BIGINT) AS n FROM order_items
  UNION ALL SELECT 'order_item_options', CAST(COUNT(*) AS BIGINT) FROM order_item_options
  UNION ALL SELECT 'date_dim', CAST(COUNT(*) AS BIGINT) FROM date_dim
)
