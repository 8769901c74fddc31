-- Runs whose exec_id is the highest of their (task_id, task_type).
SELECT e.exec_id, e.task_id, e.task_type, e.start_date, e.success_ind, e.row_count, e.duration_seconds
FROM task_exec e
JOIN (SELECT task_id, task_type, max(exec_id) AS exec_id FROM task_exec GROUP BY ALL) m
  ON m.exec_id = e.exec_id AND m.task_id IS NOT DISTINCT FROM e.task_id AND m.task_type IS NOT DISTINCT FROM e.task_type
