-- region channel breakdown over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
)
SELECT region, channel, total_revenue, num_orders, avg_order_value, revenue_std,
  CASE WHEN SUM(total_revenue) OVER () = 0 THEN
       CASE WHEN total_revenue > 0 THEN CAST('inf' AS DOUBLE) WHEN total_revenue < 0 THEN CAST('-inf' AS DOUBLE) END
       ELSE total_revenue / SUM(total_revenue) OVER () * 100 END AS revenue_share_pct
FROM (SELECT region, channel, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders,
             CASE WHEN COUNT(rev) > 0 THEN SUM(rev) / COUNT(rev) END AS avg_order_value, stddev_samp(rev) AS revenue_std
      FROM t WHERE region IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2)
