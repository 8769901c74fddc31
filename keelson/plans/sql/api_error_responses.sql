-- Failed calls with the code and message of an {"error": {...}} body.
SELECT response_id, endpoint, company, http_status,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.error') = 'OBJECT'
            THEN body ->> '$.error.code' END AS error_code,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.error') = 'OBJECT'
            THEN body ->> '$.error.message' END AS message,
       body AS raw_body
FROM api_response WHERE http_status <> 200
