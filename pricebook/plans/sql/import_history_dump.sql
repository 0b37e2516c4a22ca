-- The store with the days that only the old export holds.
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
stripped AS (
  SELECT company_name, symbol, regexp_replace(initial_investment, '^\s+|\s+$', '', 'g') AS stake, regexp_replace(date, '^\s+|\s+$', '', 'g') AS day, regexp_replace(price, '^\s+|\s+$', '', 'g') AS amount FROM history_dump
),
parsed AS (
  SELECT s.company_name, coalesce(c.current_symbol, s.symbol) AS symbol,
         CASE WHEN regexp_matches(stake, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+|[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?)([eE][+-]?[0-9]+)?$')
              THEN try_cast(replace(stake, ',', '') AS DOUBLE) END AS initial_investment,
         CASE WHEN regexp_matches(day, '^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}$') THEN try_cast(replace(day, '/', '-') AS DATE) END AS date,
         CASE WHEN regexp_matches(amount, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+|[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?)([eE][+-]?[0-9]+)?$')
              THEN try_cast(replace(amount, ',', '') AS DOUBLE) END AS price
  FROM stripped AS s LEFT JOIN chains AS c ON c.ticker = s.symbol
),
usable AS (
  SELECT company_name, symbol, initial_investment, date, min(price) AS price FROM parsed
  WHERE isfinite(initial_investment) AND isfinite(price) AND date IS NOT NULL GROUP BY ALL HAVING min(price) = max(price)
),
stored AS (
  SELECT DISTINCT coalesce(c.current_symbol, p.symbol) AS symbol, p.initial_investment, p.date
  FROM price_history AS p LEFT JOIN chains AS c ON c.ticker = p.symbol
)
SELECT company_name, symbol, initial_investment, date, price FROM price_history
UNION ALL
SELECT company_name, symbol, initial_investment, date, price FROM usable ANTI JOIN stored USING (symbol, initial_investment, date)
