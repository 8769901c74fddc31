-- Connection ids listed more than once.
SELECT connection_guid, count(*) AS row_count, count(DISTINCT connection_name) AS names,
       count(DISTINCT host_type) AS host_types
FROM data_connection GROUP BY connection_guid HAVING count(*) > 1
