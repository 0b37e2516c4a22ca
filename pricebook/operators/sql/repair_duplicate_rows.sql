-- Exact repeated rows collapsed.
SELECT DISTINCT company_name, symbol, initial_investment, date, price FROM price_history
