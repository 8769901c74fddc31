-- Runs with the last definition saved before or at their start.
WITH runs AS (SELECT DISTINCT ON (exec_id) * FROM task_exec)
SELECT r.exec_id, r.task_id, r.task_type, r.start_date, r.success_ind, d.version_id, d.saved_date
FROM runs r LEFT JOIN LATERAL (
  SELECT version_id, saved_date FROM task_definition d
  WHERE d.task_id = r.task_id AND d.task_type = r.task_type AND d.saved_date <= r.start_date
  ORDER BY saved_date DESC, version_id DESC NULLS LAST LIMIT 1) d ON true
