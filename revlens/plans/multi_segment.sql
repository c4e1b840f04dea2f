-- multi segment over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
), long AS (
  SELECT 'region' AS segment, region AS value, rev FROM t WHERE region IS NOT NULL
  UNION ALL SELECT 'channel', channel, rev FROM t WHERE channel IS NOT NULL
), seg AS (
  SELECT segment, value, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders,
         CASE WHEN COUNT(rev) > 0 THEN SUM(rev) / COUNT(rev) END AS avg_order_value,
         stddev_samp(rev) AS revenue_std
  FROM long GROUP BY segment, value
)
SELECT segment, value,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY total_revenue DESC, value ASC) AS INTEGER) AS rank,
       total_revenue, num_orders, avg_order_value, revenue_std,
       CASE WHEN SUM(total_revenue) OVER (PARTITION BY segment) = 0 THEN
            CASE WHEN total_revenue > 0 THEN CAST('inf' AS DOUBLE) WHEN total_revenue < 0 THEN CAST('-inf' AS DOUBLE) END
            ELSE total_revenue / SUM(total_revenue) OVER (PARTITION BY segment) * 100 END AS revenue_share_pct
FROM seg
