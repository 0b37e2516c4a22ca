-- Each holding's return on each stored date against its latest earlier priced date.
WITH daily AS (
  SELECT company_name, symbol, initial_investment, date,
         min(CASE WHEN NOT isnan(price) THEN price END) AS price
  FROM price_history GROUP BY company_name, symbol, initial_investment, date
),
prev AS (
  SELECT d.*,
         (SELECT max(e.date) FROM daily AS e
          WHERE e.company_name = d.company_name AND e.symbol = d.symbol
            AND e.initial_investment = d.initial_investment AND e.date < d.date AND e.price IS NOT NULL) AS prev_date
  FROM daily AS d
)
SELECT p.company_name, p.symbol, p.initial_investment, p.date, CAST(round(CAST(CAST(p.price AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS price, p.prev_date,
       CAST(round(CAST(CAST((p.price - e.price) / nullif(e.price, 0) * 100 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS return_percentage
FROM prev AS p LEFT JOIN daily AS e
  ON e.company_name = p.company_name AND e.symbol = p.symbol AND e.initial_investment = p.initial_investment
 AND e.date = p.prev_date
