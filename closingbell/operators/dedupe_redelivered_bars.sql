-- First delivery (earliest delivered_at, then smallest source_key) of each bar.
SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades, source_key, delivered_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades ORDER BY delivered_at, source_key) AS n
    FROM price_bars
)
WHERE n = 1
