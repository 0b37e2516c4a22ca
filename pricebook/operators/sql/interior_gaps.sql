-- Stored dates missing inside each holding's own range.
WITH h AS (
  SELECT company_name, symbol, initial_investment, min(date) AS lo, max(date) AS hi
  FROM price_history GROUP BY ALL
),
d AS (SELECT DISTINCT date FROM price_history)
SELECT h.company_name, h.symbol, h.initial_investment, d.date
FROM h JOIN d ON d.date > h.lo AND d.date < h.hi
WHERE NOT EXISTS (
  SELECT 1 FROM price_history AS p
  WHERE p.company_name = h.company_name AND p.symbol = h.symbol
    AND p.initial_investment = h.initial_investment AND p.date = d.date
)
