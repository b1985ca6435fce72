-- Instrument-days held with two or more different rows.
WITH versions AS (
    SELECT ISIN, Date, opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur, daily_traded_volume, change_prev_closing_percent, count(*) AS n FROM report_history GROUP BY ALL
)
SELECT ISIN, Date, count(*) AS n_versions, CAST(sum(n) AS BIGINT) AS n_rows,
       min(daily_traded_volume) AS min_volume, max(daily_traded_volume) AS max_volume
FROM versions
GROUP BY ISIN, Date
HAVING count(*) >= 2
