-- The warehouse table with every double rounded to two decimals.
SELECT ISIN, Date,
       round_even(opening_price_eur * 100, 0) / 100 + 0.0 AS opening_price_eur,
       round_even(closing_price_eur * 100, 0) / 100 + 0.0 AS closing_price_eur,
       round_even(minimum_price_eur * 100, 0) / 100 + 0.0 AS minimum_price_eur,
       round_even(maximum_price_eur * 100, 0) / 100 + 0.0 AS maximum_price_eur,
       daily_traded_volume,
       round_even(change_prev_closing_percent * 100, 0) / 100 + 0.0 AS change_prev_closing_percent
FROM report_history
