-- Distinct bars over all 16 columns.
SELECT DISTINCT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades, source_key, delivered_at FROM price_bars
