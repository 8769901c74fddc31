-- Items with a unit price of zero (prices read from the raw element text).
WITH b AS (SELECT body FROM api_response
           WHERE endpoint = 'items' AND http_status = 200 AND json_valid(body)),
r AS (SELECT unnest(regexp_extract_all(body, '\{[^{}]*\}')) AS r FROM b),
t AS (SELECT r ->> '$.No_' AS No_, r ->> '$.Description' AS Description,
             regexp_extract(r, '"Unit Price"\s*:\s*([-0-9.eE+]+)', 1)::DECIMAL(38,20) AS "Unit Price"
      FROM r)
SELECT * FROM t WHERE "Unit Price" = 0
