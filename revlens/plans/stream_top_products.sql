-- streamed top products: equals the batch top ten (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS qty,
         CAST(txn_date AS DATE) AS d,
         last_day(txn_date) AS m
  FROM transactions
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product ASC) AS INTEGER) AS rank, *
  FROM (SELECT product, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders,
               CASE WHEN COUNT(rev) > 0 THEN SUM(rev) / COUNT(rev) END AS avg_revenue
        FROM t WHERE product IS NOT NULL GROUP BY product)
) WHERE rank <= 10
