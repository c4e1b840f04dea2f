-- monthly revenue of the last version of each line in the last upload of each path (DuckDB dialect)
WITH current AS (
  SELECT file_id FROM source_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1
), t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev
  FROM transactions WHERE file_id IN (SELECT file_id FROM current)
), latest AS (
  SELECT * FROM t
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC, rev DESC NULLS LAST, txn_date DESC NULLS LAST) = 1
)
SELECT last_day(txn_date) AS month, COALESCE(SUM(rev), 0.0) AS total_revenue, COUNT(rev) AS num_orders
FROM latest WHERE txn_date IS NOT NULL GROUP BY 1
