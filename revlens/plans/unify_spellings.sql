-- the most frequent spelling of each product, region and channel (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev, last_day(txn_date) AS m
  FROM transactions
), long AS (
  SELECT 'product' AS segment, product AS value, rev FROM t
  UNION ALL SELECT 'region', region, rev FROM t
  UNION ALL SELECT 'channel', channel, rev FROM t
), counted AS (
  SELECT segment, value, lower(regexp_replace(nfc_normalize(value), '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')) AS name,
         COUNT(*) AS num_rows, SUM(rev) AS total
  FROM long WHERE value IS NOT NULL GROUP BY segment, value
)
SELECT segment, value, first_value(value) OVER (PARTITION BY segment, name ORDER BY num_rows DESC, value) AS unified,
       num_rows, COALESCE(SUM(total) OVER (PARTITION BY segment, name), 0.0) AS unified_revenue
FROM counted
