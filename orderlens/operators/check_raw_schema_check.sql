-- needs:
WITH found AS (
  SELECT table_name, column_name,
    CASE
      WHEN data_type = 'BIGINT' THEN 'bigint'
      WHEN data_type = 'INTEGER' THEN 'int'
      WHEN data_type = 'VARCHAR' THEN 'string'
      WHEN data_type = 'BOOLEAN' THEN 'boolean'
      WHEN data_type = 'DATE' THEN 'date'
      WHEN data_type = 'DOUBLE' THEN 'double'
      WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(replace(data_type, ' ', ''))
    END AS found_type
  FROM information_schema.columns
  WHERE table_name IN ('order_items', 'order_item_options', 'date_dim')
), expected AS (
  SELECT * FROM (VALUES
    ('order_items', 'order_id', 'bigint'),
    ('order_items', 'lineitem_id', 'int'),
    ('order_items', 'user_id', 'string'),
    ('order_items', 'restaurant_id', 'string'),
    ('order_items', 'creation_time_utc', 'string or timestamp or timestamp_ntz'),
    ('order_items', 'is_loyalty', 'boolean'),
    ('order_items', 'item_price', 'decimal(18,2)'),
    ('order_items', 'item_quantity', 'int'),
    ('order_item_options', 'order_id', 'bigint'),
    ('order_item_options', 'lineitem_id', 'int'),
    ('order_item_options', 'option_price', 'decimal(18,2)'),
    ('order_item_options', 'option_quantity', 'int'),
    ('date_dim', 'date_key', 'date')
  ) t(table_name, column_name, expected_type)
)
SELECT
  COALESCE(e.table_name, f.table_name) AS table_name,
  COALESCE(e.column_name, f.column_name) AS column_name,
  e.expected_type,
  f.found_type,
  CASE WHEN e.expected_type IS NULL THEN TRUE
       WHEN f.found_type IS NULL THEN FALSE
       ELSE list_contains(string_split(e.expected_type, ' or '), f.found_type) END AS ok
FROM expected e
FULL OUTER JOIN found f ON e.table_name = f.table_name AND e.column_name = f.column_name
