-- Comparison after rewriting stale tickers in the store.
WITH RECURSIVE events AS (SELECT DISTINCT symbol, old_symbol, changed_on FROM ticker_renames),
link AS (
  SELECT old_symbol AS from_symbol, symbol AS to_symbol FROM (
    SELECT *, row_number() OVER (PARTITION BY old_symbol ORDER BY changed_on DESC, symbol DESC) AS k FROM events
  ) WHERE k = 1
),
tickers AS (SELECT symbol AS ticker FROM events UNION SELECT old_symbol FROM events),
walk(ticker, t, hops, visited) AS (
  SELECT ticker, ticker, 0, [ticker] FROM tickers
  UNION ALL
  SELECT w.ticker, l.to_symbol, w.hops + 1, list_append(w.visited, l.to_symbol)
  FROM walk AS w JOIN link AS l ON l.from_symbol = w.t
  WHERE NOT list_contains(w.visited, l.to_symbol)
),
chains AS (
  SELECT ticker, arg_max(t, hops) AS current_symbol, CAST(max(hops) AS INTEGER) AS hops FROM walk GROUP BY ticker
),
canonical AS (
  SELECT p.company_name, coalesce(c.current_symbol, p.symbol) AS symbol, p.initial_investment, p.date, p.price
  FROM price_history AS p LEFT JOIN chains AS c ON c.ticker = p.symbol
),
bounds AS (
  SELECT (SELECT min(date) FROM price_history) AS d0, (SELECT max(date) FROM price_history) AS d1
),
endpoint AS (
  SELECT s.company_name, s.symbol, s.initial_investment,
         sum(CASE WHEN s.date = b.d0 AND NOT isnan(s.price) THEN s.price END) AS start_price,
         sum(CASE WHEN s.date = b.d1 AND NOT isnan(s.price) THEN s.price END) AS end_price
  FROM canonical AS s JOIN bounds AS b ON s.date = b.d0 OR s.date = b.d1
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
