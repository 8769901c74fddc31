WITH ended AS (
  SELECT DISTINCT task_id, task_type, exec_id, start_date, success_ind
  FROM check_history WHERE success_ind IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (success_ind) OVER (
    PARTITION BY task_id, task_type ORDER BY exec_id) AS successes,
    min(CASE WHEN success_ind THEN struct_pack(e := exec_id, s := start_date) END) OVER (
    PARTITION BY task_id, task_type ORDER BY exec_id
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING).s AS recovered_at
  FROM ended)
SELECT task_id, task_type, min(exec_id) AS first_exec_id, count(*) AS failed_runs,
       arg_min(start_date, exec_id) AS started_at, any_value(recovered_at) AS recovered_at
FROM numbered WHERE NOT success_ind
GROUP BY task_id, task_type, successes
