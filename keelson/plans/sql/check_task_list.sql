-- Versions of the two check task types, repeats kept.
SELECT task_id, task_type, version_id, uat, title, system_id
FROM task_version WHERE task_type IN ('single', 'compare')
