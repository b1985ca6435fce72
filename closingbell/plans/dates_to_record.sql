-- Days a run for start 2024-01-02 and today 2024-03-28 records as done.
WITH ledger_dates AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(trim(source_date), '\d{4}-\d{2}-\d{2}')
                         THEN try_strptime(trim(source_date), '%Y-%m-%d')::DATE END AS d
    FROM run_ledger
),
spine AS (
    SELECT unnest(generate_series(DATE '2024-01-02', DATE '2024-03-28', INTERVAL 1 DAY))::DATE AS d
),
missing AS (
    SELECT d FROM spine WHERE d NOT IN (SELECT d FROM ledger_dates WHERE d IS NOT NULL)
),
m AS (SELECT min(d) AS m FROM missing)
SELECT unnest(generate_series(m, DATE '2024-03-28', INTERVAL 1 DAY))::DATE AS source_date
FROM m
WHERE m IS NOT NULL
