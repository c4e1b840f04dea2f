-- streamed summary totals: headline figures over all sale rows (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d
  FROM transactions
)
SELECT COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_transactions,
       CASE WHEN COUNT(rev) > 0 THEN SUM(rev) / COUNT(rev) END AS avg_order_value,
       stddev_samp(rev) AS revenue_std, COALESCE(CAST(trunc(SUM(qty)) AS BIGINT), 0) AS total_units,
       MIN(d) AS period_start, MAX(d) AS period_end
FROM t
