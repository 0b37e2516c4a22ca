-- Lookback dates (as of 2023-03-01) the store still needs.
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM price_history)
SELECT 'end' AS reason, DATE '2023-02-28' AS date FROM b WHERE hi IS NULL OR DATE '2023-02-28' > hi
UNION ALL
SELECT 'start', DATE '2021-03-01' FROM b WHERE lo IS NULL OR DATE '2021-03-01' < lo
