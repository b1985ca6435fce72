-- Weekly values per instrument from unrounded daily values, prices rounded.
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
           first(StartPrice ORDER BY Time, StartPrice) AS op,
           last(StartPrice ORDER BY Time, StartPrice) AS cl,
           min(MinPrice) AS mn, max(MaxPrice) AS mx, sum(TradedVolume) AS vol
    FROM complete GROUP BY ISIN, Date
)
SELECT ISIN, date_trunc('week', Date)::DATE AS week_start,
       round_even(first(op ORDER BY Date) * 100, 0) / 100 + 0.0 AS open,
       round_even(last(cl ORDER BY Date) * 100, 0) / 100 + 0.0 AS close,
       round_even(min(mn) * 100, 0) / 100 + 0.0 AS low,
       round_even(max(mx) * 100, 0) / 100 + 0.0 AS high,
       CAST(sum(vol) AS BIGINT) AS volume,
       CAST(count(*) AS INTEGER) AS trading_days
FROM daily
GROUP BY ISIN, date_trunc('week', Date)::DATE
