-- Silver closes: every bronze bar row as symbol, date and close.
SELECT symbol, date, close AS price FROM bronze_bars
