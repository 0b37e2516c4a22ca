-- The store as it stood before the latest run took effect.
WITH committed AS (
  SELECT run_id, min(committed_at) AS committed_at FROM store_runs WHERE committed_at IS NOT NULL GROUP BY run_id
),
ordered AS (SELECT run_id, row_number() OVER (ORDER BY committed_at, run_id) AS k FROM committed),
kept AS (SELECT * FROM ordered WHERE k < (SELECT max(k) FROM ordered)),
owners AS (
  SELECT w.date, max(k.k) AS k FROM (SELECT DISTINCT run_id, date FROM store_writes) AS w JOIN kept AS k ON k.run_id = w.run_id
  GROUP BY w.date
)
SELECT w.company_name, w.symbol, w.initial_investment, w.date, w.price
FROM store_writes AS w JOIN kept AS k ON k.run_id = w.run_id JOIN owners AS o ON o.date = w.date AND o.k = k.k
