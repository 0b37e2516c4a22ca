-- The whole store, read back from its CSV dump.
SELECT company_name, symbol, initial_investment, date, price FROM price_history
