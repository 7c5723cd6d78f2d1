-- Every bronze close with the sector and currency of its exact-symbol listing.
SELECT b.symbol, b.date, b.close AS price, l.sector, l.currency
FROM bronze_bars b LEFT JOIN listings l ON l.symbol = b.symbol
