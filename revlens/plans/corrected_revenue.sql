-- monthly revenue as delivered and from the last version of each line (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev, last_day(txn_date) AS m
  FROM transactions
), latest AS (
  SELECT * FROM t
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC, rev DESC NULLS LAST, txn_date DESC NULLS LAST) = 1
), corrected AS (SELECT m, SUM(rev) AS total, COUNT(rev) AS n FROM latest GROUP BY m)
SELECT d.m AS month, delivered_revenue, COALESCE(total, 0.0) AS corrected_revenue, COALESCE(n, 0) AS corrected_orders
FROM (SELECT m, COALESCE(SUM(rev), 0.0) AS delivered_revenue FROM t WHERE m IS NOT NULL GROUP BY m) d
LEFT JOIN corrected c ON c.m = d.m
