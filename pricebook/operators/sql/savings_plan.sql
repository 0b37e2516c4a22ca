-- Each stake invested in equal monthly parts, and all at once.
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
store AS (
  SELECT p.company_name, coalesce(c.current_symbol, p.symbol) AS symbol, p.initial_investment, p.date, p.price
  FROM price_history AS p LEFT JOIN chains AS c ON c.ticker = p.symbol
),
holdings AS (SELECT DISTINCT company_name, symbol, initial_investment FROM store),
agreed AS (
  SELECT company_name, symbol, initial_investment, date, min(price) AS price FROM store
  WHERE price > 0 AND isfinite(price) GROUP BY ALL HAVING count(DISTINCT price) = 1
),
bought AS (
  SELECT company_name, symbol, initial_investment, arg_min(price, date) AS price FROM agreed
  GROUP BY company_name, symbol, initial_investment, date_trunc('month', date)
),
shares AS (
  SELECT company_name, symbol, initial_investment, count(*) AS n, initial_investment / count(*) * sum(1 / price) AS no_shares
  FROM bought GROUP BY company_name, symbol, initial_investment
),
ends AS (
  SELECT company_name, symbol, initial_investment, arg_min(price, date) AS p0, arg_max(price, date) AS p1 FROM agreed
  GROUP BY company_name, symbol, initial_investment
)
SELECT h.company_name, h.symbol, h.initial_investment, coalesce(s.n, 0) AS n_purchases, s.no_shares,
       s.no_shares * e.p1 AS current_value, h.initial_investment / e.p0 * e.p1 AS lump_sum_value
FROM holdings AS h LEFT JOIN shares AS s USING (company_name, symbol, initial_investment)
LEFT JOIN ends AS e USING (company_name, symbol, initial_investment)
