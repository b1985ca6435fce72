-- Every bar with the first validation rule it breaks.
SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, Date, Time, StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades, source_key, delivered_at,
       CASE WHEN ISIN IS NULL OR Mnemonic IS NULL OR Date IS NULL OR Time IS NULL
                 OR StartPrice IS NULL OR isnan(StartPrice) OR EndPrice IS NULL OR isnan(EndPrice)
                 OR MinPrice IS NULL OR isnan(MinPrice) OR MaxPrice IS NULL OR isnan(MaxPrice)
                 OR TradedVolume IS NULL THEN 'missing_value'
            WHEN MinPrice > MaxPrice THEN 'min_above_max'
            WHEN TradedVolume < 0 THEN 'negative_volume'
            WHEN StartPrice < 0 OR MaxPrice < 0 OR MinPrice < 0 OR EndPrice < 0 THEN 'negative_price'
       END AS reason
FROM price_bars
