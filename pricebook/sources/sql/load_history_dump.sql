-- The snapshot rebuilt from the old export.
WITH typed AS (
  SELECT company_name, symbol,
         CASE WHEN regexp_matches(trim(initial_investment), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(initial_investment) AS DOUBLE) END AS initial_investment,
         CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(date) AS DATE) END AS date,
         CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(price) AS DOUBLE) END AS price
  FROM history_dump
)
SELECT * FROM typed
