-- monthly trend by region over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
), mon AS (
  SELECT region, date_trunc('month', txn_date) AS ms, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders,
         CASE WHEN COUNT(rev) > 0 THEN SUM(rev) / COUNT(rev) END AS avg_revenue
  FROM t WHERE region IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2
), cal AS (
  SELECT region, s AS ms FROM (SELECT region, MIN(ms) lo, MAX(ms) hi FROM mon GROUP BY region) b,
       LATERAL unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS g(s)
), trend AS (
  SELECT cal.region, last_day(CAST(cal.ms AS DATE)) AS month, COALESCE(mon.total_revenue, 0.0) AS total_revenue,
         COALESCE(mon.num_orders, 0) AS num_orders, mon.avg_revenue
  FROM cal LEFT JOIN mon ON cal.region = mon.region AND cal.ms = mon.ms
)
SELECT * FROM trend
