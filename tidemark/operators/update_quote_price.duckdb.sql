-- Bronze quotes with the price of symbol AFYYB3 set to 50.0.
SELECT symbol, name, currency, CASE WHEN symbol = 'AFYYB3' THEN 50.0 ELSE price END AS price, range_52w, quoted_at
FROM bronze_quotes
