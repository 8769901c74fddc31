-- Task versions with more than one distinct definition row.
SELECT task_id, task_type, version_id, count(*) AS definitions, max(saved_date) AS last_saved
FROM (SELECT DISTINCT * FROM task_definition)
GROUP BY task_id, task_type, version_id HAVING count(*) > 1
