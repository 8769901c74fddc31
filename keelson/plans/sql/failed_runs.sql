-- Jobs whose outcome is Failed (any case).
WITH ps AS (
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
),
d AS (SELECT DISTINCT poll_id, job_id, triggered_at, polled_at FROM job_poll),
j AS (SELECT job_id, min(triggered_at) + INTERVAL 60 MINUTE AS deadline FROM d GROUP BY job_id),
o AS (SELECT d.*, j.deadline,
             lag(polled_at) OVER (PARTITION BY d.job_id ORDER BY polled_at, poll_id) AS prev
      FROM d JOIN j USING (job_id)),
c AS (SELECT * FROM o WHERE (prev IS NULL OR prev < deadline)
                        AND polled_at <= deadline + INTERVAL 1 MINUTE),
cs AS (SELECT c.job_id, c.polled_at, c.poll_id, s.status, s.start_time, s.end_time,
              s.failure_reason, s.is_terminal
       FROM c JOIN (SELECT DISTINCT * FROM ps) s USING (poll_id)),
t AS (SELECT DISTINCT ON (job_id) * FROM cs WHERE is_terminal ORDER BY job_id, polled_at, poll_id),
l AS (SELECT DISTINCT ON (job_id) * FROM cs ORDER BY job_id, polled_at DESC, poll_id DESC),
r AS (
SELECT j.job_id, CASE WHEN t.job_id IS NOT NULL THEN t.status ELSE 'TimedOut' END AS status,
       CASE WHEN t.job_id IS NOT NULL THEN t.start_time ELSE l.start_time END AS start_time,
       CASE WHEN t.job_id IS NOT NULL THEN t.end_time ELSE l.end_time END AS end_time,
       CASE WHEN t.job_id IS NOT NULL THEN t.failure_reason ELSE l.failure_reason END AS failure_reason
FROM j LEFT JOIN t USING (job_id) LEFT JOIN l USING (job_id)
WHERE t.job_id IS NOT NULL
   OR (SELECT max(logged_at) FROM job_poll) >= j.deadline + INTERVAL 1 MINUTE)
SELECT job_id, failure_reason FROM r WHERE lower(status) = 'failed'
