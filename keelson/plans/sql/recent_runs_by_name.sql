-- Ten latest runs of the busiest pipeline that are not in progress.
WITH p AS (SELECT pipeline_name FROM factory_run GROUP BY pipeline_name
           ORDER BY count(*) DESC, pipeline_name LIMIT 1)
SELECT * FROM factory_run
WHERE lower(pipeline_name) = lower((SELECT pipeline_name FROM p))
  AND (status IS NULL OR lower(status) <> 'inprogress')
  AND last_updated BETWEEN (SELECT max(last_updated) FROM factory_run) - INTERVAL 700 DAY
                       AND (SELECT max(last_updated) FROM factory_run)
ORDER BY run_start DESC NULLS LAST, run_id LIMIT 10
