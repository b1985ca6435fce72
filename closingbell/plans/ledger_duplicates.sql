-- Source dates recorded more than once, with first and last stamps.
SELECT source_date, count(*) AS n_records,
       min(CASE WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d') END) AS first_stamp,
       max(CASE WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d') END) AS last_stamp
FROM run_ledger
GROUP BY source_date
HAVING count(*) >= 2
