-- Processed dates that received bars delivered after they were processed.
WITH processed AS (
    SELECT CASE WHEN regexp_full_match(trim(source_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(source_date), '%Y-%m-%d')::DATE END AS d,
           min(CASE WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d') END) AS processed_at
    FROM run_ledger
    GROUP BY 1
)
SELECT p.d AS source_date, p.processed_at, count(*) AS late_bars
FROM processed p JOIN price_bars b ON b.Date = p.d AND b.delivered_at > p.processed_at
WHERE p.d IS NOT NULL
GROUP BY p.d, p.processed_at
