-- Successful polls whose body yields no job object.
WITH s AS (
WITH p AS (SELECT poll_id, job_id, polled_at,
                  CASE WHEN json_valid(body) THEN body::JSON END AS j
           FROM job_poll WHERE http_status BETWEEN 200 AND 299),
o AS (SELECT poll_id, job_id, polled_at,
        CASE WHEN json_type(j) = 'ARRAY' THEN j -> '$[0]'
             WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.value') = 'ARRAY' THEN
               (SELECT e FROM (SELECT unnest(json_extract(j, '$.value[*]')) AS e,
                                      generate_subscripts(json_extract(j, '$.value[*]'), 1) AS i)
                ORDER BY try_cast(e ->> '$.startTimeUtc' AS TIMESTAMPTZ) DESC NULLS LAST, i LIMIT 1)
             WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY' THEN
               (SELECT e FROM (SELECT unnest(json_extract(j, '$.items[*]')) AS e,
                                      generate_subscripts(json_extract(j, '$.items[*]'), 1) AS i)
                ORDER BY try_cast(e ->> '$.startTimeUtc' AS TIMESTAMPTZ) DESC NULLS LAST, i LIMIT 1)
             WHEN json_type(j) = 'OBJECT' THEN j END AS obj
      FROM p)
SELECT poll_id, job_id, polled_at, obj ->> '$.status' AS status,
       try_cast(obj ->> '$.startTimeUtc' AS TIMESTAMPTZ) AS start_time,
       try_cast(obj ->> '$.endTimeUtc' AS TIMESTAMPTZ) AS end_time,
       obj ->> '$.failureReason' AS failure_reason,
       coalesce(lower(obj ->> '$.status') IN ('completed', 'failed', 'cancelled'), false) AS is_terminal
FROM o WHERE json_type(obj) = 'OBJECT'
)
SELECT poll_id, job_id, polled_at, body FROM job_poll p
WHERE http_status BETWEEN 200 AND 299
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.poll_id = p.poll_id)
