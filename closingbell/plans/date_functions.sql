-- Ledger rows with the date parsed, shifted a day each way and formatted again, and the stamp parsed and formatted.
WITH parsed AS (
    SELECT CASE WHEN regexp_full_match(trim(source_date), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(trim(source_date), '%Y-%m-%d')::DATE END AS d,
           CASE WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d') END AS ts
    FROM run_ledger
)
SELECT d AS source_date, d - 1 AS day_before, d + 1 AS day_after, strftime(d, '%Y-%m-%d') AS source_date_text,
       ts AS processed_at, strftime(ts, '%Y-%m-%d %H:%M:%S') AS processed_at_text
FROM parsed
