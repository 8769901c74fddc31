-- The split of each task's runs that explains most of the variance of their log durations.
WITH runs AS (
  SELECT DISTINCT ON (exec_id) task_id, task_type, exec_id, start_date, ln(duration_seconds) AS x
  FROM check_history WHERE duration_seconds > 0),
sides AS (
  SELECT *, count(*) OVER earlier AS n1, var_pop(x) OVER earlier AS v1, avg(x) OVER earlier AS m1,
         count(*) OVER later AS n2, var_pop(x) OVER later AS v2, avg(x) OVER later AS m2,
         var_pop(x) OVER task * count(*) OVER task AS total
  FROM runs
  WINDOW task AS (PARTITION BY task_id, task_type),
         earlier AS (PARTITION BY task_id, task_type ORDER BY exec_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         later AS (PARTITION BY task_id, task_type ORDER BY exec_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
splits AS (
  SELECT *, 1 - (n1 * v1 + n2 * v2) / total AS explained FROM sides WHERE n1 >= 10 AND n2 >= 10 AND total > 0)
SELECT task_id, task_type, exec_id AS first_exec_id, start_date AS shifted_at, exp(m2 - m1) AS ratio, explained
FROM splits
QUALIFY row_number() OVER (PARTITION BY task_id, task_type ORDER BY round(explained, 12) DESC, exec_id) = 1 AND explained >= 0
