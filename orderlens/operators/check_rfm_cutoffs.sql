-- needs: order_lines, order_options, order_fact, customer_snapshot, rfm_metrics, rfm_cutoffs=rfm_exact_cutoffs
SELECT metric, p, cutoff FROM rfm_cutoffs
