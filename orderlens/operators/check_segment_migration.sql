-- needs: order_lines, order_options, order_fact, as_of_dates=as_of_pair, customer_snapshots, rfm_dated
SELECT COALESCE(a.segment, 'none') AS from_segment, b.segment AS to_segment, CAST(COUNT(*) AS BIGINT) AS customers
FROM (SELECT * FROM rfm_dated WHERE as_of_date = DATE '${second}') b
LEFT JOIN (SELECT * FROM rfm_dated WHERE as_of_date = DATE '${first}') a ON a.user_id IS NOT DISTINCT FROM b.user_id
GROUP BY 1, 2
