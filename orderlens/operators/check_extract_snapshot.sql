-- needs: 
SELECT 'order_items' AS source_table, CAST(COUNT(*) AS BIGINT) AS row_count,
  'raw/order_items/extract_date=${extract_date}/' AS target_path, '${extract_date}' AS extract_date FROM order_items
UNION ALL
SELECT 'order_item_options', CAST(COUNT(*) AS BIGINT), 'raw/order_item_options/extract_date=${extract_date}/', '${extract_date}' FROM order_item_options
UNION ALL
SELECT 'date_dim', CAST(COUNT(*) AS BIGINT), 'raw/date_dim/extract_date=${extract_date}/', '${extract_date}' FROM date_dim
