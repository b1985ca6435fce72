-- The ledger's stored column names and whether they are the expected two.
SELECT list(column_name ORDER BY column_index) AS columns,
       count(*) = 2 AND count(*) FILTER (WHERE column_name = 'source_date') = 1
           AND count(*) FILTER (WHERE column_name = 'datetime_of_processing') = 1 AS valid
FROM (SELECT column_name, row_number() OVER () AS column_index FROM (DESCRIBE run_ledger))
