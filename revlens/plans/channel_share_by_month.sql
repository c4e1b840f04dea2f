-- channel share by month over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
)
SELECT month, channel, total_revenue,
  CASE WHEN SUM(total_revenue) OVER (PARTITION BY month) = 0 THEN
       CASE WHEN total_revenue > 0 THEN CAST('inf' AS DOUBLE) WHEN total_revenue < 0 THEN CAST('-inf' AS DOUBLE) END
       ELSE total_revenue / SUM(total_revenue) OVER (PARTITION BY month) * 100 END AS revenue_share_pct
FROM (SELECT m AS month, channel, COALESCE(SUM(rev), 0.0) AS total_revenue FROM t
      WHERE m IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2)
