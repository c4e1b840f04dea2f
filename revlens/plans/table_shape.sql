-- table shape over the transactions table (DuckDB dialect)
SELECT COUNT(*) AS num_rows, CAST(10 AS INTEGER) AS num_columns FROM transactions
