-- How many store keys repeat, and whether none does.
WITH d AS (SELECT date, company_name, initial_investment FROM price_history GROUP BY ALL HAVING count(*) > 1)
SELECT count(*) AS n_duplicate_keys, count(*) = 0 AS passed FROM d
