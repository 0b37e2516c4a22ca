-- One summed (non-NaN) price column per stored date, named YYYY-MM-DD, per holding.
PIVOT (
  SELECT company_name, symbol, initial_investment, strftime(date, '%Y-%m-%d') AS day,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM price_history
) ON day USING sum(price) GROUP BY company_name, symbol, initial_investment
