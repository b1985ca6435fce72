-- The warehouse table written as Parquet: written, and the rows read back.
SELECT count(*) > 0 AS written, count(*) AS n_rows FROM report_history
