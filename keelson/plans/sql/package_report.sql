-- Package versions with type, system and latest run.
WITH le AS (SELECT e.task_id, e.task_type, e.start_date, e.success_ind, e.duration_seconds
            FROM task_exec e JOIN (SELECT task_id, task_type, max(exec_id) AS exec_id
                                   FROM task_exec GROUP BY ALL) m USING (task_id, task_type, exec_id))
SELECT v.task_id, v.task_type, v.title, s.label AS system_name, le.start_date, le.success_ind,
       le.duration_seconds, d.saved_date, d.package_type_id, p.label AS package_type
FROM task_version v
LEFT JOIN task_definition d ON d.task_type = 'package' AND d.task_id = v.task_id AND d.version_id = v.version_id
LEFT JOIN code_list p ON p.domain = 'package_type' AND p.code = d.package_type_id
LEFT JOIN code_list s ON s.domain = 'system' AND s.code = v.system_id
LEFT JOIN le ON le.task_id = v.task_id AND le.task_type = v.task_type
WHERE v.task_type = 'package'
