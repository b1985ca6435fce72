-- Ledger rows with a parsed date and processing timestamp.
SELECT CASE WHEN regexp_full_match(trim(source_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(source_date), '%Y-%m-%d')::DATE END AS source_date,
       CASE WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d') END AS processed_at
FROM run_ledger
