-- Per day, the ten largest volumes and their share of the day's volume.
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
           min(MinPrice) AS mn, max(MaxPrice) AS mx,
           CAST(sum(TradedVolume) AS BIGINT) AS vol
    FROM complete
    GROUP BY ISIN, Date
),
report AS (
    SELECT ISIN, Date,
           round_even(op * 100, 0) / 100 + 0.0 AS opening_price_eur,
           round_even(cl * 100, 0) / 100 + 0.0 AS closing_price_eur,
           round_even(mn * 100, 0) / 100 + 0.0 AS minimum_price_eur,
           round_even(mx * 100, 0) / 100 + 0.0 AS maximum_price_eur,
           vol AS daily_traded_volume,
           round_even((op - prev) / nullif(prev, 0) * 100 * 100, 0) / 100 + 0.0 AS change_prev_closing_percent
    FROM (SELECT *, lag(op) OVER (PARTITION BY ISIN ORDER BY Date) AS prev FROM daily)
    WHERE Date >= DATE '2024-01-03'
),
totals AS (SELECT Date, sum(daily_traded_volume) AS total FROM report GROUP BY Date)
SELECT r.Date, CAST(rank AS INTEGER) AS rank, ISIN, daily_traded_volume,
       CAST(daily_traded_volume AS DOUBLE) / nullif(CAST(total AS DOUBLE), 0) AS share
FROM (
    SELECT *, row_number() OVER (PARTITION BY Date ORDER BY daily_traded_volume DESC, ISIN) AS rank
    FROM report
) r JOIN totals t ON r.Date = t.Date
WHERE rank <= 10
