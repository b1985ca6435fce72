-- Distinct warehouse rows.
SELECT DISTINCT ISIN, Date, opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur, daily_traded_volume, change_prev_closing_percent FROM report_history
