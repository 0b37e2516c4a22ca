-- Each holding's ups and downs and its share of its portfolio's, with a row for every holding on every stored date.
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
worths AS (
  SELECT h.*, d.date, a.price, last_value(a.price IGNORE NULLS) OVER (PARTITION BY h.company_name, h.symbol, h.initial_investment ORDER BY d.date) AS latest,
         first_value(a.price IGNORE NULLS) OVER (PARTITION BY h.company_name, h.symbol, h.initial_investment ORDER BY d.date) AS first
  FROM holdings AS h CROSS JOIN (SELECT DISTINCT date FROM price_history) AS d
  LEFT JOIN agreed AS a USING (company_name, symbol, initial_investment, date)
),
swings AS (
  SELECT *, worth - lag(worth) OVER (PARTITION BY company_name, symbol, initial_investment ORDER BY date) AS swing
  FROM (SELECT *, coalesce(initial_investment * latest / first, initial_investment) AS worth FROM worths)
),
totals AS (SELECT initial_investment, date, sum(swing) AS total FROM swings GROUP BY ALL)
SELECT company_name, symbol, initial_investment, stddev_pop(swing) AS volatility,
       CASE WHEN var_pop(total) > 0 THEN covar_pop(swing, total) / var_pop(total) END AS risk_share
FROM swings JOIN totals USING (initial_investment, date)
GROUP BY company_name, symbol, initial_investment
