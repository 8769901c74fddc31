-- Items of the saved item lists. DuckDB's JSON reader turns numbers into
-- doubles, so the 20-digit prices are read from the raw element text.
WITH b AS (SELECT body FROM api_response
           WHERE endpoint = 'items' AND http_status = 200 AND json_valid(body)),
r AS (SELECT unnest(regexp_extract_all(body, '\{[^{}]*\}')) AS r FROM b)
SELECT r ->> '$.No_' AS No_, r ->> '$.Description' AS Description,
       regexp_extract(r, '"Unit Price"\s*:\s*([-0-9.eE+]+)', 1)::DECIMAL(38,20) AS "Unit Price",
       regexp_extract(r, '"Unit Cost"\s*:\s*([-0-9.eE+]+)', 1)::DECIMAL(38,20) AS "Unit Cost",
       r ->> '$."Vendor No_"' AS "Vendor No_"
FROM r
