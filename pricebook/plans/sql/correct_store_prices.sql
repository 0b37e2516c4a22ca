-- Every store row with the vendor's final close, or its own price where there is none.
WITH RECURSIVE events AS (SELECT DISTINCT symbol, old_symbol, changed_on FROM ticker_renames),
asof_pairs AS (SELECT DISTINCT symbol, date FROM price_history),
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
final AS (SELECT * FROM closes WHERE received_at >= date + INTERVAL 21 HOUR)
SELECT p.company_name, p.symbol, p.initial_investment, p.date, coalesce(f.price, p.price) AS price, p.price AS old_price
FROM price_history AS p JOIN asof_resolved AS a ON a.symbol = p.symbol AND a.date = p.date
LEFT JOIN final AS f ON f.symbol = a.request_symbol AND f.date = a.date
