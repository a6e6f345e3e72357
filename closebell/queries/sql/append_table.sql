SELECT price_id, stock_id, date, open, high, low, close, volume FROM fact_prices
