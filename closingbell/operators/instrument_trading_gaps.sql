-- Market days inside an instrument's span on which it has no bar.
WITH days AS (SELECT DISTINCT ISIN, Date FROM price_bars),
market AS (SELECT DISTINCT Date FROM price_bars),
spans AS (SELECT ISIN, min(Date) AS lo, max(Date) AS hi FROM days GROUP BY ISIN)
SELECT s.ISIN, m.Date
FROM spans s JOIN market m ON m.Date BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.ISIN = s.ISIN AND d.Date = m.Date)
