-- Per instrument: first and last day, days traded, bars and incomplete bars.
SELECT ISIN, min(Date) AS first_date, max(Date) AS last_date,
       CAST(count(DISTINCT Date) AS INTEGER) AS trading_days,
       count(*) AS n_bars,
       count(*) FILTER (WHERE ISIN IS NULL OR Mnemonic IS NULL OR Date IS NULL OR Time IS NULL
                 OR StartPrice IS NULL OR isnan(StartPrice) OR EndPrice IS NULL OR isnan(EndPrice)
                 OR MinPrice IS NULL OR isnan(MinPrice) OR MaxPrice IS NULL OR isnan(MaxPrice)
                 OR TradedVolume IS NULL) AS n_incomplete
FROM price_bars
GROUP BY ISIN
