-- Silver closes model: the symbol, trading date and closing price of a bar.
symbol,
date,
close AS price
