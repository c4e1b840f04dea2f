-- summary by file over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
)
SELECT file_id, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_transactions,
       COALESCE(CAST(trunc(SUM(qty)) AS BIGINT), 0) AS total_units, MIN(d) AS period_start, MAX(d) AS period_end
FROM t GROUP BY file_id
