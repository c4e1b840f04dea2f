-- revenue summary: the report's seven headline fields, money rounded to cents (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d
  FROM transactions
)
SELECT round_even(COALESCE(SUM(rev), 0.0), 2) AS total_revenue,
       COALESCE(CAST(trunc(SUM(qty)) AS BIGINT), 0) AS total_units,
       round_even(SUM(rev) / NULLIF(COUNT(rev), 0), 2) AS avg_order_value,
       round_even(CAST(median(rev) AS DOUBLE), 2) AS median_order_value,
       COUNT(rev) AS num_transactions,
       round_even(stddev_samp(rev), 2) AS revenue_std,
       COALESCE(CAST(MIN(d) AS VARCHAR), 'N/A') || ' to ' || COALESCE(CAST(MAX(d) AS VARCHAR), 'N/A') AS period
FROM t
