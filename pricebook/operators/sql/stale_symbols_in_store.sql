-- Store rows filed under a ticker that was later renamed.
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
)
SELECT p.company_name, p.symbol, count(*) AS n_rows, min(p.date) AS first_date, max(p.date) AS last_date,
       any_value(c.current_symbol) AS current_symbol
FROM price_history AS p JOIN chains AS c ON c.ticker = p.symbol
WHERE p.symbol IN (SELECT old_symbol FROM ticker_renames)
GROUP BY p.company_name, p.symbol
