-- revenue for each subset of month, region, channel and product (DuckDB dialect)
WITH t AS (
  SELECT last_day(txn_date) AS month, region, channel, product, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev
  FROM transactions
)
SELECT month, region, channel, product, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders,
       CASE WHEN COUNT(rev) > 1 THEN stddev_samp(rev) END AS revenue_std
FROM t GROUP BY CUBE (month, region, channel, product)
HAVING (GROUPING(month) = 1 OR month IS NOT NULL) AND (GROUPING(region) = 1 OR region IS NOT NULL)
   AND (GROUPING(channel) = 1 OR channel IS NOT NULL) AND (GROUPING(product) = 1 OR product IS NOT NULL)
