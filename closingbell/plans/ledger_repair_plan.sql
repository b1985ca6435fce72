-- Days to report again: days with complete bars delivered after the day was first processed, and each affected instrument's next observed day.
WITH processed AS (
    SELECT CASE WHEN regexp_full_match(trim(source_date), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(trim(source_date), '%Y-%m-%d')::DATE END AS d,
           min(CASE WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                    THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d %H:%M:%S')
                    WHEN regexp_full_match(trim(datetime_of_processing), '\d{4}-\d{2}-\d{2}')
                    THEN try_strptime(trim(datetime_of_processing), '%Y-%m-%d') END) AS processed_at
    FROM run_ledger
    GROUP BY 1
),
good AS (
    SELECT ISIN, Date, delivered_at FROM price_bars
    WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
      AND StartPrice IS NOT NULL AND NOT isnan(StartPrice) AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
      AND MinPrice IS NOT NULL AND NOT isnan(MinPrice) AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
      AND TradedVolume IS NOT NULL
),
late AS (
    SELECT DISTINCT g.ISIN, g.Date FROM good g JOIN processed p ON g.Date = p.d AND g.delivered_at > p.processed_at
),
following AS (
    SELECT ISIN, Date, lead(Date) OVER (PARTITION BY ISIN ORDER BY Date) AS nxt FROM (SELECT DISTINCT ISIN, Date FROM good)
),
dependent AS (
    SELECT f.ISIN, f.nxt AS Date FROM late l JOIN following f ON l.ISIN = f.ISIN AND l.Date = f.Date WHERE f.nxt IS NOT NULL
),
flagged AS (
    SELECT ISIN, Date, 1 AS is_late FROM late UNION ALL SELECT ISIN, Date, 0 FROM dependent
)
SELECT Date AS source_date,
       count(DISTINCT CASE WHEN is_late = 1 THEN ISIN END) AS late_instruments,
       count(DISTINCT CASE WHEN is_late = 0 THEN ISIN END) AS dependent_instruments
FROM flagged
GROUP BY Date
