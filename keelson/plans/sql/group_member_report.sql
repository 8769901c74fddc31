-- Group members (no step markers) with titles of DEV task versions.
WITH m AS (SELECT task_id, unnest(members) AS m FROM task_definition WHERE task_type = 'group')
SELECT m.task_id AS object_group_id, m.m.object_type AS object_type, m.m.object_id AS object_id, v.title
FROM m LEFT JOIN task_version v
  ON v.uat = 'DEV' AND v.task_type = m.m.object_type AND v.task_id = m.m.object_id
WHERE m.m.object_type IS NOT NULL AND m.m.object_type <> 'step'
