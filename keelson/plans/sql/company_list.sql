-- Companies named in saved company-list responses.
WITH b AS (SELECT response_id, body FROM api_response
           WHERE endpoint = 'companies' AND http_status = 200 AND json_valid(body)
             AND json_type(body) = 'OBJECT' AND json_type(body, '$.value') = 'ARRAY'),
r AS (SELECT response_id, unnest(json_extract(body, '$.value[*]')) AS r FROM b)
SELECT response_id, r ->> '$.id' AS id, r ->> '$.name' AS name FROM r
