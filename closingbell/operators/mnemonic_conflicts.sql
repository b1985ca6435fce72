-- Trading symbols used by two or more instruments.
SELECT Mnemonic, CAST(count(DISTINCT ISIN) AS INTEGER) AS n_isins, list(DISTINCT ISIN ORDER BY ISIN) AS isins
FROM price_bars
WHERE Mnemonic IS NOT NULL
GROUP BY Mnemonic
HAVING count(DISTINCT ISIN) >= 2
