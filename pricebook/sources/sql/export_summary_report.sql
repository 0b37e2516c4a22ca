-- The 11 report lines.
WITH bounds AS (
  SELECT (SELECT min(date) FROM price_history) AS d0, (SELECT max(date) FROM price_history) AS d1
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
),
winner AS (
  SELECT company_name, symbol, change_percentage, CAST(round(CAST(CAST(current_value - initial_investment AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS gross_profit
  FROM comparison WHERE rank = 1 AND exact_change IS NOT NULL
  ORDER BY exact_change DESC, symbol, initial_investment, company_name LIMIT 1
),
totals AS (
  SELECT sum(initial_investment) AS initial_total, CAST(round(CAST(CAST(coalesce(sum(current_value), 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS current_total,
         count(*) FILTER (WHERE current_value IS NULL) AS n_unpriced, count(*) AS n
  FROM comparison
),
summary AS (
  SELECT (SELECT d0 FROM bounds) AS start_date, (SELECT d1 FROM bounds) AS end_date,
         w.company_name, w.symbol, w.change_percentage, w.gross_profit,
         t.initial_total, t.current_total, t.n_unpriced
  FROM totals AS t LEFT JOIN winner AS w ON true
  WHERE t.n > 0
),
lines AS (
  SELECT [
    'Stock price comparison', '',
    'Current date: ' || coalesce(strftime(end_date, '%Y-%m-%d'), 'n/a'),
    'Start date: ' || coalesce(strftime(start_date, '%Y-%m-%d'), 'n/a'), '',
    'Greatest relative increase:  ' || coalesce(company_name, 'n/a') || ' (' || coalesce(symbol, 'n/a') || ')',
    'Growth %:  ' || coalesce(printf('%.2f', change_percentage), 'n/a'),
    'Gross profit: $ ' || coalesce(printf('%.2f', gross_profit), 'n/a') || ' ',
    '',
    'Initial total investment:  ' || coalesce(printf('%.2f', initial_total), 'n/a'),
    'Current total investment (growth):  ' || coalesce(printf('%.2f', current_total), 'n/a')
  ] AS l FROM summary
)
SELECT CAST(i AS INTEGER) AS line_no, l[i] AS line FROM lines, range(1, 12) AS r(i)
