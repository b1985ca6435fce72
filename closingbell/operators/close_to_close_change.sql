-- Close-to-close percent change per instrument and day from 2024-01-03, rounded.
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
prev AS (SELECT *, lag(cl) OVER (PARTITION BY ISIN ORDER BY Date) AS p FROM daily)
SELECT ISIN, Date,
       round_even(cl * 100, 0) / 100 + 0.0 AS closing_price_eur,
       round_even(p * 100, 0) / 100 + 0.0 AS previous_closing_price,
       round_even((cl - p) / nullif(p, 0) * 100 * 100, 0) / 100 + 0.0 AS close_change_percent
FROM prev
WHERE Date >= DATE '2024-01-03'
