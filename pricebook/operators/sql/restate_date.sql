-- Rows of the latest date moved to the day before.
SELECT company_name, symbol, initial_investment,
       CASE WHEN date = (SELECT max(date) FROM price_history)
            THEN CAST((SELECT max(date) FROM price_history) - INTERVAL 1 DAY AS DATE) ELSE date END AS date,
       price
FROM price_history
