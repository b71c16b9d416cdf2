-- Caller-supplied cutoffs in the long form of the cutoffs table.
SELECT * FROM (VALUES
  ('recency', 0.2, ${r1}), ('recency', 0.4, ${r2}), ('recency', 0.6, ${r3}), ('recency', 0.8, ${r4}),
  ('frequency', 0.2, ${f1}), ('frequency', 0.4, ${f2}), ('frequency', 0.6, ${f3}), ('frequency', 0.8, ${f4}),
  ('monetary', 0.2, ${m1}), ('monetary', 0.4, ${m2}), ('monetary', 0.6, ${m3}), ('monetary', 0.8, ${m4})
) t(metric, p, cutoff)
