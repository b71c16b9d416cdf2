-- needs: order_lines, order_options, order_fact, customer_snapshot, rfm_metrics, rfm_cutoffs=rfm_exact_cutoffs, rfm_scored
SELECT user_id, recency_days, frequency_90d, monetary_90d
FROM rfm_scored
WHERE segment = 'Churn_Risk'
ORDER BY recency_days DESC, user_id ASC NULLS LAST
LIMIT ${k}
