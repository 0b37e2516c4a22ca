-- Each holding's largest fall from an earlier peak close, with the peak and trough dates.
WITH daily AS (
  SELECT company_name, symbol, initial_investment, date,
         min(CASE WHEN NOT isnan(price) THEN price END) AS price
  FROM price_history GROUP BY company_name, symbol, initial_investment, date
),
priced AS (SELECT * FROM daily WHERE price IS NOT NULL),
peaks AS (
  SELECT d.*,
         (SELECT e.date FROM priced AS e
          WHERE e.company_name = d.company_name AND e.symbol = d.symbol
            AND e.initial_investment = d.initial_investment AND e.date <= d.date
          ORDER BY e.price DESC, e.date ASC LIMIT 1) AS peak_date,
         (SELECT max(e.price) FROM priced AS e
          WHERE e.company_name = d.company_name AND e.symbol = d.symbol
            AND e.initial_investment = d.initial_investment AND e.date <= d.date) AS peak_price
  FROM priced AS d
),
falls AS (SELECT *, (price - peak_price) / nullif(peak_price, 0) * 100 AS fall FROM peaks),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_name, symbol, initial_investment ORDER BY fall, date) AS k
  FROM falls WHERE fall IS NOT NULL
)
SELECT company_name, symbol, initial_investment, peak_date, date AS trough_date,
       CAST(round(CAST(CAST(fall AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_drawdown_percentage
FROM ranked WHERE k = 1
