-- lines of each path's last upload and those they replaced (DuckDB dialect)
WITH t AS (
  SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev, last_day(txn_date) AS m
  FROM transactions
), f AS (
  SELECT file_id, path, COUNT(*) OVER (PARTITION BY path) AS uploads,
         first_value(file_id) OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) AS current_file_id
  FROM source_files
)
SELECT path, current_file_id, uploads,
       COUNT(t.txn_id) FILTER (WHERE f.file_id = current_file_id) AS stored_lines,
       COALESCE(SUM(rev) FILTER (WHERE f.file_id = current_file_id), 0.0) AS stored_revenue,
       COUNT(t.txn_id) FILTER (WHERE f.file_id <> current_file_id) AS replaced_lines
FROM f LEFT JOIN t ON t.file_id = f.file_id
GROUP BY path, current_file_id, uploads
