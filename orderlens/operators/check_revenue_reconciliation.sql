-- needs: order_lines, order_options, order_fact, customer_snapshot, location_perf
SELECT
  CAST(f.n AS BIGINT) AS fact_orders, CAST(COALESCE(f.rev, 0) AS DOUBLE) AS fact_revenue,
  CAST(f.dn AS BIGINT) AS dated_orders, CAST(COALESCE(f.drev, 0) AS DOUBLE) AS dated_revenue,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS customer_orders, CAST(COALESCE(c.rev, 0) AS DOUBLE) AS customer_revenue,
  CAST(COALESCE(l.n, 0) AS BIGINT) AS location_orders, CAST(COALESCE(l.rev, 0) AS DOUBLE) AS location_revenue,
  (f.dn = COALESCE(c.n, 0) AND f.dn = COALESCE(l.n, 0)
   AND COALESCE(f.drev, 0) = COALESCE(c.rev, 0) AND COALESCE(f.drev, 0) = COALESCE(l.rev, 0)) AS balanced
FROM (SELECT COUNT(*) AS n, SUM(net_order_revenue) AS rev,
             COUNT(*) FILTER (WHERE order_date <= DATE '${as_of}') AS dn,
             SUM(net_order_revenue) FILTER (WHERE order_date <= DATE '${as_of}') AS drev
      FROM order_fact) f,
     (SELECT SUM(orders_to_date) AS n, SUM(ltv_to_date) AS rev FROM customer_snapshot) c,
     (SELECT SUM(orders) AS n, SUM(revenue) AS rev FROM location_perf) l
