-- Distinct processed source dates of the ledger.
SELECT DISTINCT CASE WHEN regexp_full_match(trim(source_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(source_date), '%Y-%m-%d')::DATE END AS source_date FROM run_ledger
