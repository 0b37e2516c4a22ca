-- Per stake and stored date, the value of the shares bought on the first date.
WITH daily AS (
  SELECT company_name, symbol, initial_investment, date,
         min(CASE WHEN NOT isnan(price) THEN price END) AS price
  FROM price_history GROUP BY company_name, symbol, initial_investment, date
),
shares AS (
  SELECT company_name, symbol, initial_investment, initial_investment / nullif(price, 0) AS shares
  FROM daily WHERE date = (SELECT min(date) FROM price_history)
),
days AS (SELECT DISTINCT date FROM price_history),
held AS (
  SELECT s.initial_investment, s.shares, t.date, d.price,
         last_value(d.price IGNORE NULLS) OVER (PARTITION BY s.company_name, s.symbol, s.initial_investment ORDER BY t.date) AS known
  FROM shares AS s CROSS JOIN days AS t
  LEFT JOIN daily AS d ON d.company_name = s.company_name AND d.symbol = s.symbol
   AND d.initial_investment = s.initial_investment AND d.date = t.date
  WHERE s.shares IS NOT NULL
)
SELECT initial_investment, date, CAST(round(CAST(CAST(sum(shares * known) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS portfolio_value,
       count(price) AS n_priced, count(*) AS n_holdings
FROM held GROUP BY initial_investment, date
