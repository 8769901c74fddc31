-- Items whose vendor number is the empty string.
WITH b AS (SELECT body FROM api_response
           WHERE endpoint = 'items' AND http_status = 200 AND json_valid(body)),
r AS (SELECT unnest(json_extract(body, '$[*]')) AS r FROM b)
SELECT r ->> '$.No_' AS No_, r ->> '$.Description' AS Description
FROM r WHERE r ->> '$."Vendor No_"' = ''
