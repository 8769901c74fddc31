-- Most recently started run per task, ties to the higher exec_id, copies once.
SELECT DISTINCT exec_id, task_id, task_type, start_date, success_ind, row_count, duration_seconds
FROM (SELECT *, rank() OVER (PARTITION BY task_id, task_type
                             ORDER BY start_date DESC, exec_id DESC) AS r FROM task_exec)
WHERE r = 1
