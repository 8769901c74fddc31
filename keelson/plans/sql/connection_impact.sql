-- Checks that use each connection, groups that run those checks, and scheduled groups among them.
WITH current AS (
  SELECT * FROM task_definition SEMI JOIN task_version USING (task_id, task_type, version_id)
  QUALIFY version_id = max(version_id) OVER (PARTITION BY task_id, task_type)),
uses AS (
  SELECT task_id, task_type, connection_guid FROM current WHERE task_type IN ('single', 'compare')
  UNION SELECT task_id, task_type, unnest(datasets).connection_guid FROM current WHERE task_type IN ('single', 'compare')),
members AS (SELECT task_id AS group_id, unnest(members) AS m FROM current WHERE task_type = 'group'),
scheduled AS (SELECT DISTINCT task_id FROM (SELECT task_id, unnest(schedules) AS s FROM current WHERE task_type = 'group') WHERE s.enabled)
SELECT u.connection_guid, (SELECT max(connection_name) FROM data_connection c WHERE c.connection_guid = u.connection_guid) AS connection_name,
       count(DISTINCT (u.task_id, u.task_type)) AS checks, count(DISTINCT group_id) AS "groups", count(DISTINCT s.task_id) AS scheduled_groups
FROM uses u LEFT JOIN members g ON g.m.object_type = u.task_type AND g.m.object_id = u.task_id LEFT JOIN scheduled s ON s.task_id = g.group_id
WHERE u.connection_guid IS NOT NULL GROUP BY u.connection_guid
