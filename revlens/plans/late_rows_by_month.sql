-- late rows by month over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
)
SELECT month, late_rows, late_revenue, total_revenue,
       CASE WHEN total_revenue <> 0 THEN late_revenue / total_revenue * 100 END AS late_share_pct
FROM (SELECT m AS month,
             COUNT(*) FILTER (WHERE loaded_at >= CAST(m AS TIMESTAMP) + INTERVAL 31 DAY) AS late_rows,
             COALESCE(SUM(rev) FILTER (WHERE loaded_at >= CAST(m AS TIMESTAMP) + INTERVAL 31 DAY), 0.0) AS late_revenue,
             COALESCE(SUM(rev), 0.0) AS total_revenue
      FROM t WHERE m IS NOT NULL GROUP BY m)
