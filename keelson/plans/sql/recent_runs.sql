-- Ten most recently started runs updated within 700 days of the newest update.
SELECT * FROM factory_run
WHERE last_updated BETWEEN (SELECT max(last_updated) FROM factory_run) - INTERVAL 700 DAY
                       AND (SELECT max(last_updated) FROM factory_run)
ORDER BY run_start DESC NULLS LAST, run_id LIMIT 10
