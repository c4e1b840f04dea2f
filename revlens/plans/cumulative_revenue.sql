-- cumulative revenue over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
), mon AS (
  SELECT m, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders,
         CASE WHEN COUNT(rev) > 0 THEN SUM(rev) / COUNT(rev) END AS avg_revenue
  FROM t WHERE m IS NOT NULL GROUP BY m
), cal AS (
  SELECT last_day(CAST(s AS DATE)) AS m
  FROM (SELECT MIN(date_trunc('month', txn_date)) lo, MAX(date_trunc('month', txn_date)) hi FROM t) b,
       LATERAL unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS g(s)
), trend AS (
  SELECT cal.m AS month, COALESCE(mon.total_revenue, 0.0) AS total_revenue,
         COALESCE(mon.num_orders, 0) AS num_orders, mon.avg_revenue
  FROM cal LEFT JOIN mon ON cal.m = mon.m
), growth AS (
  SELECT *, CASE WHEN lag(total_revenue) OVER w IS NULL THEN NULL
                 WHEN lag(total_revenue) OVER w = 0 THEN
                      CASE WHEN total_revenue > 0 THEN CAST('inf' AS DOUBLE)
                           WHEN total_revenue < 0 THEN CAST('-inf' AS DOUBLE) END
                 ELSE (total_revenue / lag(total_revenue) OVER w - 1) * 100 END AS mom_growth_pct,
            SUM(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
  FROM trend WINDOW w AS (ORDER BY month)
)
SELECT month, cumulative_revenue FROM growth
