-- Each planned request with its close, or null.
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
),
wanted AS (SELECT DATE '2021-03-01' AS date UNION SELECT DATE '2023-02-28'),
plan AS (SELECT h.*, w.date FROM holdings AS h JOIN wanted AS w ON true),
asof_pairs AS (SELECT DISTINCT symbol, date FROM plan),
back_walk(s, d, t, visited) AS (
  SELECT symbol, date, symbol, [symbol] FROM asof_pairs
  UNION ALL
  SELECT s, d, old_symbol, list_append(visited, old_symbol) FROM (
    SELECT w.s, w.d, w.visited, e.old_symbol,
           row_number() OVER (PARTITION BY w.s, w.d ORDER BY e.changed_on, e.old_symbol) AS k
    FROM back_walk AS w JOIN events AS e ON e.symbol = w.t AND e.changed_on > w.d
  ) WHERE k = 1 AND NOT list_contains(visited, old_symbol)
),
asof_resolved AS (SELECT s AS symbol, d AS date, arg_max(t, len(visited)) AS request_symbol FROM back_walk GROUP BY s, d),
planned AS (
  SELECT p.company_name, p.symbol, p.initial_investment, p.date, a.request_symbol
  FROM plan AS p JOIN asof_resolved AS a ON a.symbol = p.symbol AND a.date = p.date
),
parsed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                 THEN json_extract(body, '$.results[0].c') END AS c_json
  FROM quote_responses
),
priced AS (
  SELECT *, CAST(round(CAST(CASE
      WHEN json_type(c_json) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(c_json AS VARCHAR)
      WHEN json_type(c_json) = 'VARCHAR'
           AND regexp_matches(trim(json_extract_string(c_json, '$')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
        THEN trim(json_extract_string(c_json, '$'))
    END AS DECIMAL(38,18)), 2) AS DOUBLE) AS price
  FROM parsed
),
closes AS (
  SELECT symbol, request_date AS date, price, response_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, request_date ORDER BY received_at DESC, response_id DESC) AS k
    FROM priced WHERE status = 200 AND price IS NOT NULL
  ) WHERE k = 1
),
attached AS (
  SELECT p.*, c.price FROM planned AS p LEFT JOIN closes AS c ON c.symbol = p.request_symbol AND c.date = p.date
)
SELECT * FROM attached
