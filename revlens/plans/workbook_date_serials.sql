-- workbook date serials: date-styled numbers as timestamps per day system (DuckDB dialect)
SELECT c.file_id, c.sheet_index, c.row_num, c.col_num,
       (CASE WHEN s.date_system = 1904 THEN TIMESTAMP '1904-01-01' ELSE TIMESTAMP '1899-12-30' END)
         + to_seconds(CAST(round(CAST(c.raw_value AS DECIMAL(38, 12)) * 86400) AS BIGINT)) AS value
FROM workbook_cells c LEFT JOIN source_files s USING (file_id)
WHERE c.date_styled AND c.cell_kind = 'n'
