-- Rows, listings, missing, zero and repeated-key prices per stored date.
WITH k AS (
  SELECT date, company_name, initial_investment, count(*) AS n
  FROM price_history GROUP BY ALL
)
SELECT p.date, p.n_rows, p.n_listings, p.n_null_price, p.n_zero_price, coalesce(d.n_dup, 0) AS n_duplicate_keys
FROM (
  SELECT date, count(*) AS n_rows, count(DISTINCT company_name) AS n_listings,
         count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS n_null_price,
         count(*) FILTER (WHERE price = 0) AS n_zero_price
  FROM price_history GROUP BY date
) AS p
LEFT JOIN (SELECT date, count(*) AS n_dup FROM k WHERE n > 1 GROUP BY date) AS d USING (date)
