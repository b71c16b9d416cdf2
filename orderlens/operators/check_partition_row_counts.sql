-- needs: order_lines, order_options, order_fact
SELECT as_of_date, CAST((SELECT COUNT(*) FROM order_fact) AS BIGINT) AS row_count
FROM (VALUES (DATE '${second}'), (DATE '${first}')) t(as_of_date)
ORDER BY as_of_date DESC
