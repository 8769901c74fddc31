-- Check versions whose task's latest run failed.
WITH d AS (SELECT * FROM task_definition WHERE task_type IN ('single', 'compare')),
c AS (
  SELECT task_id, task_type, version_id, owner_user_id, exception_email_cc,
         CASE WHEN len(list_filter(coalesce(datasets, []), lambda x: x.dataset_id = 1)) > 0
              THEN list_filter(datasets, lambda x: x.dataset_id = 1) ELSE [NULL] END AS a1,
         CASE WHEN len(list_filter(coalesce(datasets, []), lambda x: x.dataset_id = 2)) > 0
              THEN list_filter(datasets, lambda x: x.dataset_id = 2) ELSE [NULL] END AS a2
  FROM d WHERE task_type = 'compare'),
p1 AS (SELECT * EXCLUDE (a1), unnest(a1) AS e1 FROM c),
p2 AS (SELECT * EXCLUDE (a2), unnest(a2) AS e2 FROM p1),
q AS (SELECT task_id, task_type, version_id, owner_user_id, exception_email_cc FROM p2
      UNION ALL
      SELECT task_id, task_type, version_id, owner_user_id, exception_email_cc
      FROM d WHERE task_type = 'single'),
le AS (SELECT e.task_id, e.task_type, e.start_date, e.success_ind, e.duration_seconds
       FROM task_exec e JOIN (SELECT task_id, task_type, max(exec_id) AS exec_id
                              FROM task_exec GROUP BY ALL) m USING (task_id, task_type, exec_id))
SELECT v.task_id, v.task_type, v.title, u.label AS owner_email, q.exception_email_cc,
       le.start_date, le.duration_seconds
FROM task_version v
LEFT JOIN q ON q.task_id = v.task_id AND q.task_type = v.task_type AND q.version_id = v.version_id
LEFT JOIN code_list u ON u.domain = 'user' AND u.code = q.owner_user_id
JOIN le ON le.task_id = v.task_id AND le.task_type = v.task_type
WHERE v.task_type IN ('single', 'compare') AND le.success_ind = false
