-- incremental monthly upsert: final stored monthly totals with the latest load time (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev, last_day(txn_date) AS m
  FROM transactions
)
SELECT m AS month, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders,
       MAX(loaded_at) AS last_loaded_at
FROM t WHERE m IS NOT NULL GROUP BY m
