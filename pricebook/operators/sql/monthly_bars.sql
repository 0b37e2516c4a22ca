-- Monthly open, high, low, close and volume of each listing under its current ticker.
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
answers AS (
  SELECT DISTINCT response_id, symbol, request_date, received_at, json_extract(body, '$.results[0]') AS result FROM quote_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
fields AS (SELECT *, unnest(['o', 'h', 'l', 'c', 'v']) AS field FROM answers),
written AS (
  SELECT *, trim(json_extract_string(result, '$.' || field)) AS number, json_type(result, '$.' || field) AS kind FROM fields
),
numbers AS (
  SELECT *, CASE WHEN field = 'v' THEN CAST(number AS DOUBLE) ELSE CAST(round(CAST(number AS DECIMAL(38,18)), 2) AS DOUBLE) END AS value FROM written
  WHERE kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') AND regexp_matches(number, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
),
daily AS (
  SELECT response_id, symbol, request_date AS date, received_at, max(value) FILTER (WHERE field = 'o') AS o, max(value) FILTER (WHERE field = 'h') AS h,
         max(value) FILTER (WHERE field = 'l') AS l, max(value) FILTER (WHERE field = 'c') AS c, max(value) FILTER (WHERE field = 'v') AS v
  FROM numbers GROUP BY ALL HAVING c IS NOT NULL
),
final AS (
  SELECT d.*, coalesce(t.current_symbol, d.symbol) AS listing
  FROM (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC, response_id DESC) = 1) AS d
  LEFT JOIN chains AS t ON t.ticker = d.symbol
  WHERE CAST(received_at AS TIMESTAMP) >= d.date + INTERVAL 21 HOUR
),
back_walk(s, d, t, visited) AS (
  SELECT DISTINCT listing, date, listing, [listing] FROM final
  UNION ALL
  SELECT s, d, old_symbol, list_append(visited, old_symbol) FROM (
    SELECT w.s, w.d, w.visited, e.old_symbol,
           row_number() OVER (PARTITION BY w.s, w.d ORDER BY e.changed_on, e.old_symbol) AS k
    FROM back_walk AS w JOIN events AS e ON e.symbol = w.t AND e.changed_on > w.d
  ) WHERE k = 1 AND NOT list_contains(visited, old_symbol)
),
in_use AS (SELECT s AS listing, d AS date, arg_max(t, len(visited)) AS symbol FROM back_walk GROUP BY s, d)
SELECT listing AS symbol, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_days, arg_min(o, date) FILTER (WHERE o IS NOT NULL) AS open,
       max(h) AS high, min(l) AS low, arg_max(c, date) AS close, sum(v) AS volume
FROM final JOIN in_use USING (listing, date, symbol) GROUP BY 1, 2
