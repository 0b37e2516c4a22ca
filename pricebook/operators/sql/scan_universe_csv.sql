-- The company list with the byte-order mark removed.
WITH universe AS (SELECT CASE WHEN starts_with(company_name, chr(65279)) THEN substr(company_name, 2) ELSE company_name END AS company_name, symbol FROM listings)
SELECT company_name, symbol FROM universe
