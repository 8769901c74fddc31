-- Most recently started run of every pipeline.
SELECT DISTINCT ON (pipeline_name) *
FROM factory_run
ORDER BY pipeline_name, run_start DESC NULLS LAST, last_updated DESC NULLS LAST, run_id
