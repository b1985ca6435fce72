-- Instrument-days from 2024-01-03 with volume over 3x the median of the previous 20 observed days (5 at least).
WITH complete AS (
    SELECT *
    FROM price_bars
    WHERE ISIN IS NOT NULL AND Mnemonic IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
      AND StartPrice IS NOT NULL AND NOT isnan(StartPrice)
      AND EndPrice IS NOT NULL AND NOT isnan(EndPrice)
      AND MinPrice IS NOT NULL AND NOT isnan(MinPrice)
      AND MaxPrice IS NOT NULL AND NOT isnan(MaxPrice)
      AND TradedVolume IS NOT NULL
),
daily AS (
    SELECT ISIN, Date,
           last(StartPrice ORDER BY Time, StartPrice) AS cl,
           CAST(sum(TradedVolume) AS BIGINT) AS vol
    FROM complete
    GROUP BY ISIN, Date
),
scored AS (
    SELECT ISIN, Date, vol,
           median(vol) OVER w AS m,
           count(vol) OVER w AS n
    FROM daily
    WINDOW w AS (PARTITION BY ISIN ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT ISIN, Date, vol AS daily_traded_volume, CAST(m AS DOUBLE) AS trailing_median, vol / m AS ratio
FROM scored
WHERE n >= 5 AND m > 0 AND vol > 3.0 * m AND Date >= DATE '2024-01-03'
