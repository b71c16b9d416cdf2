-- needs: order_lines, order_options, order_fact, customer_snapshot, rfm_metrics, rfm_cutoffs=rfm_exact_cutoffs, rfm_scored
SELECT user_id, recency_days, frequency_90d, monetary_90d, CAST(loyalty_flag AS INTEGER) AS loyalty_flag,
  CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score, segment, DATE '${as_of}' AS as_of_date
FROM rfm_scored
