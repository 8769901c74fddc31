-- Check versions with queries, connections, system, owner and latest run.
WITH d AS (SELECT * FROM task_definition WHERE task_type IN ('single', 'compare')),
c AS (
  SELECT task_id, task_type, version_id, saved_date, owner_user_id, exception_email_cc,
         CASE WHEN len(list_filter(coalesce(datasets, []), lambda x: x.dataset_id = 1)) > 0
              THEN list_filter(datasets, lambda x: x.dataset_id = 1) ELSE [NULL] END AS a1,
         CASE WHEN len(list_filter(coalesce(datasets, []), lambda x: x.dataset_id = 2)) > 0
              THEN list_filter(datasets, lambda x: x.dataset_id = 2) ELSE [NULL] END AS a2
  FROM d WHERE task_type = 'compare'),
p1 AS (SELECT * EXCLUDE (a1), unnest(a1) AS e1 FROM c),
p2 AS (SELECT * EXCLUDE (a2), unnest(a2) AS e2 FROM p1),
q AS (
  SELECT task_id, task_type, version_id, saved_date, owner_user_id, exception_email_cc,
         e1.query AS ds1_query, e1.connection_guid AS ds1_connection,
         e2.query AS ds2_query, e2.connection_guid AS ds2_connection FROM p2
  UNION ALL
  SELECT task_id, task_type, version_id, saved_date, owner_user_id, exception_email_cc,
         sql_command, connection_guid, NULL, NULL FROM d WHERE task_type = 'single'),
conn AS (SELECT connection_guid, max(connection_name) AS n, max(host_type) AS h
         FROM data_connection GROUP BY connection_guid),
le AS (SELECT e.task_id, e.task_type, e.start_date, e.success_ind, e.row_count, e.duration_seconds
       FROM task_exec e JOIN (SELECT task_id, task_type, max(exec_id) AS exec_id
                              FROM task_exec GROUP BY ALL) m USING (task_id, task_type, exec_id))
SELECT v.task_id, v.task_type, v.title, s.label AS system_name, q.ds1_query, q.ds2_query,
       c1.n AS ds1_connection_name, c1.h AS ds1_host_type,
       c2.n AS ds2_connection_name, c2.h AS ds2_host_type,
       q.saved_date, u.label AS owner_email, q.exception_email_cc,
       le.start_date, le.success_ind, le.row_count, le.duration_seconds
FROM task_version v
LEFT JOIN q ON q.task_id = v.task_id AND q.task_type = v.task_type AND q.version_id = v.version_id
LEFT JOIN conn c1 ON c1.connection_guid = q.ds1_connection
LEFT JOIN conn c2 ON c2.connection_guid = q.ds2_connection
LEFT JOIN code_list s ON s.domain = 'system' AND s.code = v.system_id
LEFT JOIN code_list u ON u.domain = 'user' AND u.code = q.owner_user_id
LEFT JOIN le ON le.task_id = v.task_id AND le.task_type = v.task_type
WHERE v.task_type IN ('single', 'compare')
