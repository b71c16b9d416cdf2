-- needs: order_lines, order_options, order_fact, customer_snapshot, rfm_metrics, rfm_cutoffs=rfm_exact_cutoffs, rfm_scored
SELECT segment, CAST(COUNT(*) AS BIGINT) AS customers
FROM rfm_scored
GROUP BY segment
ORDER BY customers DESC, segment
