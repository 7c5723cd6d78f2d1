SELECT symbol, date, open, high, low, close, volume FROM bars
