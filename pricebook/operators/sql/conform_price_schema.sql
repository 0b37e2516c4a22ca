-- The five store columns with NaN prices as null.
SELECT company_name, symbol, CAST(initial_investment AS DOUBLE) AS initial_investment, CAST(date AS DATE) AS date,
       CASE WHEN isnan(price) THEN NULL ELSE CAST(price AS DOUBLE) END AS price
FROM price_history
