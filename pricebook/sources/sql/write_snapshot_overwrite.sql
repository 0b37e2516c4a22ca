-- The snapshot read back equals the store.
SELECT company_name, symbol, initial_investment, date, price FROM price_history
