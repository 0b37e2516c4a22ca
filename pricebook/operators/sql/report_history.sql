-- The summary of the store as it stood after each committed run.
WITH runs AS (
  SELECT run_id, committed_at, row_number() OVER (ORDER BY committed_at, run_id) AS k
  FROM (SELECT run_id, min(committed_at) AS committed_at FROM store_runs WHERE committed_at IS NOT NULL GROUP BY run_id)
),
written AS (SELECT DISTINCT r.run_id, r.k, w.date FROM runs AS r JOIN store_writes AS w USING (run_id)),
stores AS (SELECT r.run_id, r.committed_at, w.date, max(w.k) AS k FROM runs AS r JOIN written AS w ON w.k <= r.k GROUP BY ALL),
ends AS (
  SELECT s.*, o.run_id AS writer, min(s.date) OVER (PARTITION BY s.run_id) AS d0, max(s.date) OVER (PARTITION BY s.run_id) AS d1
  FROM stores AS s JOIN runs AS o ON o.k = s.k
),
prices AS (
  SELECT e.run_id, e.committed_at, e.d0, e.d1, w.company_name, w.symbol, w.initial_investment,
         sum(CASE WHEN w.date = e.d0 AND NOT isnan(w.price) THEN w.price END) AS p0,
         sum(CASE WHEN w.date = e.d1 AND NOT isnan(w.price) THEN w.price END) AS p1
  FROM ends AS e JOIN store_writes AS w ON w.run_id = e.writer AND w.date = e.date WHERE e.date = e.d0 OR e.date = e.d1 GROUP BY ALL
),
measured AS (
  SELECT *, (p1 - p0) / nullif(p0, 0) * 100 AS change, CAST(round(CAST(CAST(initial_investment / nullif(p0, 0) * p1 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS worth, CAST(round(CAST(CAST(initial_investment AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS stake
  FROM prices
),
winners AS (
  SELECT * FROM measured WHERE change IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY change DESC, symbol, initial_investment, company_name) = 1
),
totals AS (
  SELECT run_id, committed_at, d0, d1, sum(stake) AS initial_total, CAST(round(CAST(CAST(coalesce(sum(worth), 0) AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS current_total, count(*) FILTER (WHERE worth IS NULL) AS n_unpriced
  FROM measured GROUP BY ALL
)
SELECT t.run_id, t.committed_at, t.d0 AS start_date, t.d1 AS end_date, w.company_name, w.symbol, CAST(round(CAST(CAST(w.change AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS change_percentage,
       CAST(round(CAST(CAST(w.worth - w.stake AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS gross_profit, t.initial_total, t.current_total, t.n_unpriced
FROM totals AS t LEFT JOIN winners AS w USING (run_id)
