-- Unrounded percent change of the opening against the previous observed day's opening.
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
op AS (
    SELECT ISIN, Date, first(StartPrice ORDER BY Time, StartPrice) AS o
    FROM complete GROUP BY ISIN, Date
),
prev AS (
    SELECT ISIN, Date, o, lag(o) OVER (PARTITION BY ISIN ORDER BY Date) AS p FROM op
)
SELECT ISIN, Date, (o - p) / nullif(p, 0) * 100 AS change_prev_closing_percent
FROM prev
