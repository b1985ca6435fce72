-- Bars of files delivered on 2024-02-09 through 2024-02-12.
SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades, source_key
FROM price_bars
WHERE substr(source_key, 1, 10) IN ('2024-02-09', '2024-02-10', '2024-02-11', '2024-02-12')
