-- Latest state of every run id in the listing.
SELECT DISTINCT ON (run_id) *
FROM factory_run
ORDER BY run_id, last_updated DESC NULLS LAST, (run_end IS NULL) DESC, run_end DESC, status DESC NULLS LAST
