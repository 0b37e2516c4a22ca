-- Comparison between the first stored dates of 2022 and of 2023.
WITH bounds AS (
  SELECT (SELECT min(date) FROM price_history WHERE date >= DATE '2022-01-01') AS d0, (SELECT min(date) FROM price_history WHERE date >= DATE '2023-01-01') AS d1
),
endpoint AS (
  SELECT s.company_name, s.symbol, s.initial_investment,
         sum(CASE WHEN s.date = b.d0 AND NOT isnan(s.price) THEN s.price END) AS start_price,
         sum(CASE WHEN s.date = b.d1 AND NOT isnan(s.price) THEN s.price END) AS end_price
  FROM price_history AS s JOIN bounds AS b ON s.date = b.d0 OR s.date = b.d1
  GROUP BY s.company_name, s.symbol, s.initial_investment
),
measured AS (
  SELECT *,
         initial_investment / nullif(start_price, 0) AS no_shares,
         (end_price - start_price) / nullif(start_price, 0) * 100 AS change_percentage
  FROM endpoint
),
raw AS (
  SELECT *, no_shares * end_price AS current_value,
         CAST(rank() OVER (PARTITION BY initial_investment ORDER BY change_percentage DESC NULLS LAST) AS INTEGER) AS rank
  FROM measured
),
comparison AS (
  SELECT company_name, symbol,
         CAST(round(CAST(CAST(initial_investment AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS initial_investment,
         CAST(round(CAST(CAST(start_price AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS start_price,
         CAST(round(CAST(CAST(end_price AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS end_price,
         CAST(round(CAST(CAST(no_shares AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS no_shares,
         CAST(round(CAST(CAST(current_value AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS current_value,
         CAST(round(CAST(CAST(change_percentage AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS change_percentage,
         rank,
         change_percentage AS exact_change
  FROM raw
)
SELECT company_name, symbol, initial_investment, start_price, end_price, no_shares, current_value, change_percentage, rank FROM comparison
