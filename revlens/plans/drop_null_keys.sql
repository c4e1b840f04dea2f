-- drop null keys over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
)
SELECT 'product' AS breakdown, COUNT(*) FILTER (WHERE product IS NULL) AS rows_left_out,
       COALESCE(SUM(rev) FILTER (WHERE product IS NULL), 0.0) AS revenue_left_out FROM t
UNION ALL SELECT 'region', COUNT(*) FILTER (WHERE region IS NULL), COALESCE(SUM(rev) FILTER (WHERE region IS NULL), 0.0) FROM t
UNION ALL SELECT 'channel', COUNT(*) FILTER (WHERE channel IS NULL), COALESCE(SUM(rev) FILTER (WHERE channel IS NULL), 0.0) FROM t
UNION ALL SELECT 'month', COUNT(*) FILTER (WHERE txn_date IS NULL), COALESCE(SUM(rev) FILTER (WHERE txn_date IS NULL), 0.0) FROM t
