-- lines with over 100 times the median revenue size of their product (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev, last_day(txn_date) AS m
  FROM transactions
), typical AS (
  SELECT product, median(abs(rev)) AS typical_revenue FROM t WHERE rev <> 0 AND product IS NOT NULL GROUP BY product
)
SELECT txn_id, t.product, revenue, typical_revenue
FROM t JOIN typical ON typical.product = t.product WHERE abs(rev) > 100 * typical_revenue
