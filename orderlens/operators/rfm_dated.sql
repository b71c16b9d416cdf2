-- RFM scores and segments at every as-of date, each date against its own exact cutoffs.
SELECT
  user_id, recency_days, frequency_90d, monetary_90d, loyalty_flag, r_score, f_score, m_score,
  CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'VIP'
    WHEN r_score <= 2 AND f_score <= 2 THEN 'Churn_Risk'
    WHEN f_score <= 2 AND r_score >= 4 THEN 'New_or_Returning'
    ELSE 'Regular'
  END AS segment,
  as_of_date
FROM (
  SELECT
    m.*,
    CASE WHEN recency_days <= c.r1 THEN 5 WHEN recency_days <= c.r2 THEN 4 WHEN recency_days <= c.r3 THEN 3
         WHEN recency_days <= c.r4 THEN 2 ELSE 1 END AS r_score,
    CASE WHEN frequency_90d <= c.f1 THEN 1 WHEN frequency_90d <= c.f2 THEN 2 WHEN frequency_90d <= c.f3 THEN 3
         WHEN frequency_90d <= c.f4 THEN 4 ELSE 5 END AS f_score,
    CASE WHEN monetary_90d <= c.m1 THEN 1 WHEN monetary_90d <= c.m2 THEN 2 WHEN monetary_90d <= c.m3 THEN 3
         WHEN monetary_90d <= c.m4 THEN 4 ELSE 5 END AS m_score
  FROM (
    SELECT as_of_date, user_id, days_since_last_order AS recency_days, CAST(orders_last_90d AS BIGINT) AS frequency_90d,
           CAST(spend_last_90d AS DOUBLE) AS monetary_90d, loyalty_flag
    FROM customer_snapshots
  ) m
  JOIN (
    SELECT
      as_of_date,
      MAX(CASE WHEN metric = 'recency' AND p = 0.2 THEN value END) AS r1,
      MAX(CASE WHEN metric = 'recency' AND p = 0.4 THEN value END) AS r2,
      MAX(CASE WHEN metric = 'recency' AND p = 0.6 THEN value END) AS r3,
      MAX(CASE WHEN metric = 'recency' AND p = 0.8 THEN value END) AS r4,
      MAX(CASE WHEN metric = 'frequency' AND p = 0.2 THEN value END) AS f1,
      MAX(CASE WHEN metric = 'frequency' AND p = 0.4 THEN value END) AS f2,
      MAX(CASE WHEN metric = 'frequency' AND p = 0.6 THEN value END) AS f3,
      MAX(CASE WHEN metric = 'frequency' AND p = 0.8 THEN value END) AS f4,
      MAX(CASE WHEN metric = 'monetary' AND p = 0.2 THEN value END) AS m1,
      MAX(CASE WHEN metric = 'monetary' AND p = 0.4 THEN value END) AS m2,
      MAX(CASE WHEN metric = 'monetary' AND p = 0.6 THEN value END) AS m3,
      MAX(CASE WHEN metric = 'monetary' AND p = 0.8 THEN value END) AS m4
    FROM (
      SELECT as_of_date, metric, value,
             ROW_NUMBER() OVER (PARTITION BY as_of_date, metric ORDER BY value) AS pos,
             COUNT(*) OVER (PARTITION BY as_of_date, metric) AS n
      FROM (
        SELECT as_of_date, 'recency' AS metric, CAST(days_since_last_order AS DOUBLE) AS value FROM customer_snapshots
        UNION ALL SELECT as_of_date, 'frequency', CAST(orders_last_90d AS DOUBLE) FROM customer_snapshots
        UNION ALL SELECT as_of_date, 'monetary', CAST(CAST(spend_last_90d AS DOUBLE) AS DOUBLE) FROM customer_snapshots
      ) v
    ) r
    JOIN (SELECT * FROM (VALUES (0.2), (0.4), (0.6), (0.8)) t(p)) ps
      ON r.pos = CAST(CEIL(r.n * CAST(ps.p AS DECIMAL(10, 6))) AS BIGINT)
    GROUP BY as_of_date
  ) c ON m.as_of_date = c.as_of_date
)
