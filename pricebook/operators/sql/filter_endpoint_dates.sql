-- Store rows on its first or last date, verbatim.
SELECT company_name, symbol, initial_investment, date, price
FROM price_history
WHERE date = (SELECT min(date) FROM price_history) OR date = (SELECT max(date) FROM price_history)
