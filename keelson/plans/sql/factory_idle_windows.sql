WITH busy AS (
  SELECT DISTINCT factory_name, run_start, coalesce(run_end, last_updated) AS until
  FROM factory_run WHERE coalesce(run_end, last_updated) >= run_start),
seen AS (
  SELECT factory_name, run_start, max(until) OVER (
    PARTITION BY factory_name ORDER BY run_start
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS idle_from
  FROM busy)
SELECT DISTINCT factory_name, idle_from, run_start AS idle_to FROM seen WHERE idle_from < run_start
