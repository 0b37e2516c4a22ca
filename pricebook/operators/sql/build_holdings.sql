-- Canonical company list, one stake per listing.
WITH RECURSIVE universe AS (SELECT CASE WHEN starts_with(company_name, chr(65279)) THEN substr(company_name, 2) ELSE company_name END AS company_name, symbol FROM listings),
events AS (SELECT DISTINCT symbol, old_symbol, changed_on FROM ticker_renames),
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
holdings AS (
  SELECT DISTINCT u.company_name, coalesce(c.current_symbol, u.symbol) AS symbol, CAST(10000.0 AS DOUBLE) AS initial_investment
  FROM universe AS u LEFT JOIN chains AS c ON c.ticker = u.symbol
)
SELECT company_name, symbol, initial_investment FROM holdings
