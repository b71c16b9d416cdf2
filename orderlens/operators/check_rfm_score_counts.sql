-- needs: order_lines, order_options, order_fact, customer_snapshot, rfm_metrics, rfm_cutoffs=rfm_exact_cutoffs, rfm_scored
SELECT CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
  segment, CAST(COUNT(*) AS BIGINT) AS customers
FROM rfm_scored
GROUP BY r_score, f_score, m_score, segment
