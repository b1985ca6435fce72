-- Bars written as CSV read back: the same rows.
SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades, source_key, delivered_at FROM price_bars
