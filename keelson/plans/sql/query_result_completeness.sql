-- Missing values per column of the saved query results of every endpoint.
WITH b AS (SELECT endpoint, body FROM api_response WHERE http_status = 200 AND json_valid(body)),
r AS (SELECT endpoint, unnest(json_extract(body, '$.results[0].tables[0].rows[*]')) AS r FROM b),
total AS (SELECT endpoint, count(*) AS row_count FROM r GROUP BY endpoint),
cell AS (SELECT endpoint, r, unnest(json_keys(r)) AS property FROM r),
found AS (SELECT endpoint, property, json_extract_string(r, '$."' || property || '"') AS v FROM cell)
SELECT f.endpoint, f.property,
       regexp_replace(f.property, '^[^\[]*\[(.*)\]$', '\1') AS column_name,
       any_value(t.row_count) AS row_count,
       any_value(t.row_count) - count(f.v) AS null_count,
       count(*) FILTER (WHERE f.v = '') AS blank_count
FROM found f JOIN total t ON f.endpoint IS NOT DISTINCT FROM t.endpoint
GROUP BY f.endpoint, f.property
