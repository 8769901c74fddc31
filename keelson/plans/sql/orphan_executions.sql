-- Runs of tasks that no task version has.
SELECT e.* FROM task_exec e
WHERE NOT EXISTS (SELECT 1 FROM task_version v WHERE v.task_id = e.task_id AND v.task_type = e.task_type)
