-- Bars with low, high and volume under their report names.
SELECT ISIN, Date, StartPrice, MinPrice AS minimum_price_eur, MaxPrice AS maximum_price_eur,
       TradedVolume AS daily_traded_volume
FROM price_bars
