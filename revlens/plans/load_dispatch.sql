-- load dispatch: reader or failure reason per uploaded file (DuckDB dialect)
WITH f AS (
  SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM source_files
), e AS (
  SELECT *, lower(regexp_extract(name, '^.+(\.[^.]+)$', 1)) AS ext FROM f
)
SELECT file_id, ext,
       CASE WHEN NOT present THEN 'missing' WHEN ext = '.csv' THEN 'csv'
            WHEN ext IN ('.xlsx', '.xls') THEN 'workbook' ELSE 'unsupported' END AS outcome,
       CASE WHEN NOT present THEN 'Data file not found: ' || path
            WHEN ext IN ('.csv', '.xlsx', '.xls') THEN NULL
            ELSE 'Unsupported file format: ' || ext || '. Supported: [''.csv'', ''.xlsx'', ''.xls'']' END AS message
FROM e
