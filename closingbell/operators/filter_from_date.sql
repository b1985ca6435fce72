-- Warehouse rows on or after 2024-02-01.
SELECT ISIN, Date, opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur, daily_traded_volume, change_prev_closing_percent FROM report_history WHERE Date >= DATE '2024-02-01'
