-- Earliest and latest stored date.
SELECT min(date) AS min_date, max(date) AS max_date FROM price_history
