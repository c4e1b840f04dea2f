-- streamed segment totals: revenue and orders per region and per channel (DuckDB dialect)
WITH t AS (SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev FROM transactions)
SELECT 'region' AS segment, region AS value, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders
FROM t WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'channel', channel, COALESCE(SUM(rev), 0.0), COUNT(rev) FROM t WHERE channel IS NOT NULL GROUP BY channel
