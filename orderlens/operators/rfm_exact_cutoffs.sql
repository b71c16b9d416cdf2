-- Exact 20/40/60/80 percent cutoffs: the value at position ceil(p * n) of each metric,
-- computed in decimals so that 0.6 * 5 is exactly 3.
SELECT r.metric, CAST(ps.p AS DOUBLE) AS p, r.value AS cutoff
FROM (
  SELECT metric, value,
         ROW_NUMBER() OVER (PARTITION BY metric ORDER BY value) AS pos,
         COUNT(*) OVER (PARTITION BY metric) AS n
  FROM (
    SELECT 'recency' AS metric, CAST(recency_days AS DOUBLE) AS value FROM rfm_metrics
    UNION ALL SELECT 'frequency', CAST(frequency_90d AS DOUBLE) FROM rfm_metrics
    UNION ALL SELECT 'monetary', CAST(monetary_90d AS DOUBLE) FROM rfm_metrics
  ) v
  WHERE value IS NOT NULL
) r
JOIN (SELECT * FROM (VALUES (0.2), (0.4), (0.6), (0.8)) t(p)) ps
  ON r.pos = CAST(CEIL(r.n * CAST(ps.p AS DECIMAL(10, 6))) AS BIGINT)
