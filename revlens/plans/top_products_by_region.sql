-- top products by region over the transactions table (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
)
SELECT * FROM (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, product) AS INTEGER) AS rank,
         product, total_revenue, num_orders, avg_revenue
  FROM (SELECT region, product, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders,
               CASE WHEN COUNT(rev) > 0 THEN SUM(rev) / COUNT(rev) END AS avg_revenue
        FROM t WHERE region IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
