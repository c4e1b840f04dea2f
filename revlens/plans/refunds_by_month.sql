-- refunds by month over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev, last_day(txn_date) AS m
  FROM transactions
)
SELECT month, refund_lines, refunded_revenue, gross_revenue,
       CASE WHEN gross_revenue > 0 THEN refunded_revenue / gross_revenue * 100
            WHEN refunded_revenue > 0 THEN 'Infinity'::DOUBLE END AS refund_share_pct
FROM (SELECT m AS month, COUNT(*) FILTER (WHERE rev < 0) AS refund_lines,
             COALESCE(SUM(-rev) FILTER (WHERE rev < 0), 0.0) AS refunded_revenue,
             COALESCE(SUM(rev) FILTER (WHERE rev > 0), 0.0) AS gross_revenue
      FROM t WHERE m IS NOT NULL GROUP BY m)
