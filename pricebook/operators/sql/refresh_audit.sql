-- Per committed run: dates written, dates replaced, rows, and holdings without a price on some date.
WITH runs AS (SELECT run_id, min(committed_at) AS committed_at FROM store_runs WHERE committed_at IS NOT NULL GROUP BY run_id),
days AS (SELECT DISTINCT r.run_id, r.committed_at, w.date FROM runs AS r JOIN store_writes AS w USING (run_id) WHERE w.date IS NOT NULL),
marked AS (
  SELECT d.*, EXISTS (SELECT 1 FROM days AS e WHERE e.date = d.date
                      AND (e.committed_at < d.committed_at OR (e.committed_at = d.committed_at AND e.run_id < d.run_id))) AS replaced
  FROM days AS d
),
lists AS (
  SELECT run_id, list(date ORDER BY date) AS written_dates, list(date ORDER BY date) FILTER (WHERE replaced) AS replaced_dates
  FROM marked GROUP BY run_id
),
priced AS (
  SELECT run_id, company_name, symbol, initial_investment, date,
         count(CASE WHEN NOT isnan(price) THEN price END) AS n
  FROM store_writes GROUP BY ALL
),
unpriced AS (SELECT run_id, count(DISTINCT (company_name, symbol, initial_investment)) AS n FROM priced WHERE n = 0 GROUP BY run_id),
sizes AS (SELECT run_id, count(*) AS n FROM store_writes GROUP BY run_id)
SELECT r.run_id, r.committed_at, coalesce(l.written_dates, []) AS written_dates, coalesce(l.replaced_dates, []) AS replaced_dates,
       coalesce(s.n, 0) AS n_rows, coalesce(u.n, 0) AS n_unpriced
FROM runs AS r LEFT JOIN lists AS l USING (run_id) LEFT JOIN sizes AS s USING (run_id) LEFT JOIN unpriced AS u USING (run_id)
