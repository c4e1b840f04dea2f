-- monthly revenue from the rows loaded by each month end (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev, last_day(txn_date) AS m
  FROM transactions
), ends AS (
  SELECT last_day(unnest(generate_series(first_load, last_load, INTERVAL 1 MONTH))) AS as_of
  FROM (SELECT date_trunc('month', min(loaded_at))::TIMESTAMP AS first_load, date_trunc('month', max(loaded_at))::TIMESTAMP AS last_load
        FROM t WHERE m IS NOT NULL)
)
SELECT as_of, m AS month, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders
FROM ends JOIN t ON t.loaded_at < as_of + INTERVAL 1 DAY
WHERE m IS NOT NULL GROUP BY as_of, m
