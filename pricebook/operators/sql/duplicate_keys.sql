-- Store keys held by more than one row.
SELECT date, company_name, initial_investment, count(*) AS count
FROM price_history GROUP BY date, company_name, initial_investment HAVING count(*) > 1
