-- Every stored row, columns in declared order.
SELECT company_name, symbol, initial_investment, date, price FROM price_history
