-- Every calendar day from 2024-01-01 (the day before the start date) to the latest bar date.
SELECT unnest(generate_series(DATE '2024-01-01', (SELECT max(Date) FROM price_bars), INTERVAL 1 DAY))::DATE AS source_date
