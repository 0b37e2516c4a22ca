-- How fetching went per requested ticker and day.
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
d AS (SELECT DISTINCT response_id, symbol, request_date, status, received_at, price FROM priced)
SELECT symbol, request_date AS date, count(*) AS n_responses,
       count(*) FILTER (WHERE status = 429) AS n_throttled,
       CAST(arg_max(status, received_at::VARCHAR || lpad(response_id::VARCHAR, 20, '0')) AS INTEGER) AS last_status,
       bool_or(status = 200 AND price IS NOT NULL) AS has_close
FROM d GROUP BY symbol, request_date
