-- The ticker in use on each stored (ticker, day).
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
asof_resolved AS (SELECT s AS symbol, d AS date, arg_max(t, len(visited)) AS request_symbol FROM back_walk GROUP BY s, d)
SELECT symbol, date, request_symbol FROM asof_resolved
