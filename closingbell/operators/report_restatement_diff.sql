-- Published warehouse rows against a fresh recomputation from the bars.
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
published AS (SELECT DISTINCT ISIN, Date, opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur, daily_traded_volume, change_prev_closing_percent FROM report_history)
SELECT p.ISIN, p.Date, count(*) AS n_published,
       bool_and(p.opening_price_eur IS NOT DISTINCT FROM r.opening_price_eur
            AND p.closing_price_eur IS NOT DISTINCT FROM r.closing_price_eur
            AND p.minimum_price_eur IS NOT DISTINCT FROM r.minimum_price_eur
            AND p.maximum_price_eur IS NOT DISTINCT FROM r.maximum_price_eur
            AND p.daily_traded_volume IS NOT DISTINCT FROM r.daily_traded_volume
            AND p.change_prev_closing_percent IS NOT DISTINCT FROM r.change_prev_closing_percent) AS same,
       CAST(max(r.daily_traded_volume) - max(p.daily_traded_volume) AS BIGINT) AS volume_diff
FROM published p JOIN report r ON p.ISIN = r.ISIN AND p.Date = r.Date
GROUP BY p.ISIN, p.Date
