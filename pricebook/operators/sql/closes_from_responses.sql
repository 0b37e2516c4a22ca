-- One close per requested ticker and day; the latest usable response wins.
WITH parsed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                 THEN json_extract(body, '$.results[0].c') END AS c_json
  FROM quote_responses
),
priced AS (
  SELECT *, CAST(round(CAST(CASE
      WHEN json_type(c_json) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(c_json AS VARCHAR)
      WHEN json_type(c_json) = 'VARCHAR'
           AND regexp_matches(trim(json_extract_string(c_json, '$')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
        THEN trim(json_extract_string(c_json, '$'))
    END AS DECIMAL(38,18)), 2) AS DOUBLE) AS price
  FROM parsed
),
closes AS (
  SELECT symbol, request_date AS date, price, response_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, request_date ORDER BY received_at DESC, response_id DESC) AS k
    FROM priced WHERE status = 200 AND price IS NOT NULL
  ) WHERE k = 1
)
SELECT * FROM closes
