-- needs:
SELECT * FROM (VALUES
  ('fact_order_revenue', 'curated/facts/fact_order_revenue', '${as_of}'),
  ('customer_daily_snapshot', 'curated/snapshots/customer_daily_snapshot', '${as_of}'),
  ('customer_rfm_daily', 'curated/snapshots/customer_rfm_daily', '${as_of}'),
  ('location_daily_perf', 'curated/facts/location_daily_perf', '${as_of}')
) t(dataset, path, as_of_date)
