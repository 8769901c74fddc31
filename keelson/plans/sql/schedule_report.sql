-- Schedules of existing group versions, once per matching version row.
WITH s AS (SELECT task_id, version_id, unnest(schedules) AS s FROM task_definition WHERE task_type = 'group')
SELECT s.task_id AS object_group_id, s.s.name AS name, s.s.enabled AS enabled,
       s.s.schedule_description AS schedule_description
FROM s JOIN task_version v ON v.task_type = 'group' AND v.task_id = s.task_id AND v.version_id = s.version_id
