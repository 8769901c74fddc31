-- Runs active at the first moment of each day or at a start, and active time by day.
WITH runs AS (SELECT DISTINCT ON (run_id) factory_name, run_start AS s, coalesce(run_end, last_updated) AS e FROM factory_run
              ORDER BY run_id, last_updated DESC, run_end DESC NULLS FIRST, status DESC),
daily AS (SELECT factory_name, day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e
          FROM (SELECT *, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
                FROM runs WHERE e > s)),
moments AS (SELECT DISTINCT factory_name, day, s AS moment FROM daily),
active AS (SELECT m.factory_name, m.day, m.moment, count(*) AS runs
           FROM moments m JOIN daily d ON d.factory_name = m.factory_name AND d.day = m.day AND d.s <= m.moment AND m.moment < d.e GROUP BY ALL),
peaks AS (SELECT DISTINCT ON (factory_name, day) * FROM active ORDER BY factory_name, day, runs DESC, moment)
SELECT p.factory_name, p.day::DATE AS day, p.runs AS peak_runs, p.moment AS peak_from, busy / 86400e6 AS average_runs
FROM peaks p JOIN (SELECT factory_name, day, sum(epoch_us(e) - epoch_us(s)) AS busy FROM daily GROUP BY ALL) b
  ON b.factory_name = p.factory_name AND b.day = p.day
