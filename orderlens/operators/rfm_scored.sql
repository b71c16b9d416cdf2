-- Scores against the cutoffs table (first cutoff >= value wins) and ordered segment rules.
SELECT
  user_id, recency_days, frequency_90d, monetary_90d, loyalty_flag, r_score, f_score, m_score,
  CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'VIP'
    WHEN r_score <= 2 AND f_score <= 2 THEN 'Churn_Risk'
    WHEN f_score <= 2 AND r_score >= 4 THEN 'New_or_Returning'
    ELSE 'Regular'
  END AS segment
FROM (
  SELECT
    m.*,
    CASE WHEN recency_days <= c.r1 THEN 5 WHEN recency_days <= c.r2 THEN 4 WHEN recency_days <= c.r3 THEN 3
         WHEN recency_days <= c.r4 THEN 2 ELSE 1 END AS r_score,
    CASE WHEN frequency_90d <= c.f1 THEN 1 WHEN frequency_90d <= c.f2 THEN 2 WHEN frequency_90d <= c.f3 THEN 3
         WHEN frequency_90d <= c.f4 THEN 4 ELSE 5 END AS f_score,
    CASE WHEN monetary_90d <= c.m1 THEN 1 WHEN monetary_90d <= c.m2 THEN 2 WHEN monetary_90d <= c.m3 THEN 3
         WHEN monetary_90d <= c.m4 THEN 4 ELSE 5 END AS m_score
  FROM rfm_metrics m
  CROSS JOIN (
    SELECT
      MAX(CASE WHEN metric = 'recency' AND p = 0.2 THEN cutoff END) AS r1,
      MAX(CASE WHEN metric = 'recency' AND p = 0.4 THEN cutoff END) AS r2,
      MAX(CASE WHEN metric = 'recency' AND p = 0.6 THEN cutoff END) AS r3,
      MAX(CASE WHEN metric = 'recency' AND p = 0.8 THEN cutoff END) AS r4,
      MAX(CASE WHEN metric = 'frequency' AND p = 0.2 THEN cutoff END) AS f1,
      MAX(CASE WHEN metric = 'frequency' AND p = 0.4 THEN cutoff END) AS f2,
      MAX(CASE WHEN metric = 'frequency' AND p = 0.6 THEN cutoff END) AS f3,
      MAX(CASE WHEN metric = 'frequency' AND p = 0.8 THEN cutoff END) AS f4,
      MAX(CASE WHEN metric = 'monetary' AND p = 0.2 THEN cutoff END) AS m1,
      MAX(CASE WHEN metric = 'monetary' AND p = 0.4 THEN cutoff END) AS m2,
      MAX(CASE WHEN metric = 'monetary' AND p = 0.6 THEN cutoff END) AS m3,
      MAX(CASE WHEN metric = 'monetary' AND p = 0.8 THEN cutoff END) AS m4
    FROM rfm_cutoffs
  ) c
)
