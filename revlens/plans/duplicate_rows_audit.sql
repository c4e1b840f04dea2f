-- duplicate rows audit over the transactions table (DuckDB dialect)
SELECT txn_id, SUM(c) AS copies, COUNT(*) AS distinct_versions,
       MAX(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END) - MIN(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END) AS revenue_spread
FROM (SELECT txn_id, order_ref, file_id, txn_date, product, region, channel, quantity, revenue, loaded_at, COUNT(*) AS c
      FROM transactions GROUP BY ALL) v
GROUP BY txn_id HAVING SUM(c) > 1
