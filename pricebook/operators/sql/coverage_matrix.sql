-- Rows per company and stored date, one column per date; no rows gives null.
PIVOT (
  SELECT company_name, strftime(date, '%Y-%m-%d') AS day, 1 AS one FROM price_history
) ON day USING sum(one) GROUP BY company_name
