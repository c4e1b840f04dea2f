-- summary by year over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
)
SELECT CAST(year(txn_date) AS INTEGER) AS year, COALESCE(SUM(rev), 0.0) AS total_revenue,
       COUNT(rev) AS num_transactions, CASE WHEN COUNT(rev) > 0 THEN SUM(rev) / COUNT(rev) END AS avg_order_value,
       CAST(median(rev) AS DOUBLE) AS median_order_value, stddev_samp(rev) AS revenue_std,
       COALESCE(CAST(trunc(SUM(qty)) AS BIGINT), 0) AS total_units
FROM t WHERE txn_date IS NOT NULL GROUP BY 1
