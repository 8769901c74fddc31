-- One flat row per check definition: single gives its own query; compare gives
-- every pair of a slot-1 and a slot-2 dataset, a missing side being NULL.
WITH d AS (SELECT * FROM task_definition WHERE task_type IN ('single', 'compare')),
c AS (
  SELECT task_id, task_type, version_id, saved_date, owner_user_id, exception_email_cc,
         CASE WHEN len(list_filter(coalesce(datasets, []), lambda x: x.dataset_id = 1)) > 0
              THEN list_filter(datasets, lambda x: x.dataset_id = 1) ELSE [NULL] END AS a1,
         CASE WHEN len(list_filter(coalesce(datasets, []), lambda x: x.dataset_id = 2)) > 0
              THEN list_filter(datasets, lambda x: x.dataset_id = 2) ELSE [NULL] END AS a2
  FROM d WHERE task_type = 'compare'),
p1 AS (SELECT * EXCLUDE (a1), unnest(a1) AS e1 FROM c),
p2 AS (SELECT * EXCLUDE (a2), unnest(a2) AS e2 FROM p1)
SELECT task_id, task_type, version_id, saved_date, owner_user_id, exception_email_cc,
       e1.query AS ds1_query, e1.connection_guid AS ds1_connection,
       e2.query AS ds2_query, e2.connection_guid AS ds2_connection
FROM p2
UNION ALL
SELECT task_id, task_type, version_id, saved_date, owner_user_id, exception_email_cc,
       sql_command, connection_guid, NULL, NULL
FROM d WHERE task_type = 'single'
