-- Per trading day: bars, bars delivered in a later day's file, and the largest delay.
WITH b AS (
    SELECT Date, CASE WHEN regexp_full_match(substr(source_key, 1, 10), '\d{4}-\d{2}-\d{2}')
                      THEN try_strptime(substr(source_key, 1, 10), '%Y-%m-%d')::DATE END AS file_date
    FROM price_bars
)
SELECT Date, count(*) AS n_bars, count(*) FILTER (WHERE file_date > Date) AS n_late,
       CAST(coalesce(max(CASE WHEN file_date > Date THEN file_date - Date END), 0) AS INTEGER) AS max_days_late
FROM b
GROUP BY Date
