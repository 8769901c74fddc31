-- Failed status requests with request id, error code and message.
WITH p AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j
           FROM job_poll WHERE http_status NOT BETWEEN 200 AND 299),
k AS (SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_exists(j, '$.errorCode'), false) AS api,
                coalesce(json_type(j) = 'OBJECT' AND json_exists(j, '$.error'), false) AS tok FROM p),
r AS (SELECT poll_id, job_id, polled_at, http_status,
             CASE WHEN api THEN j ->> '$.requestId' END AS request_id,
             CASE WHEN api THEN j ->> '$.errorCode' WHEN tok THEN j ->> '$.error' END AS error_code,
             CASE WHEN api THEN j ->> '$.message' WHEN tok THEN j ->> '$.error_description'
                  ELSE body END AS message
      FROM k)
SELECT *, coalesce(lower(error_code) = 'insufficientprivileges', false) AS insufficient_privileges FROM r
