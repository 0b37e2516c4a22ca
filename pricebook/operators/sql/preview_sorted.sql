-- The first 20 store rows in a fixed order.
SELECT CAST(row_number() OVER (ORDER BY company_name, date, symbol, initial_investment, price NULLS FIRST) AS INTEGER) AS row_no,
       company_name, symbol, initial_investment, date, price
FROM price_history
ORDER BY company_name, date, symbol, initial_investment, price NULLS FIRST
LIMIT 20
