-- Customer records whose email is exactly the empty string.
WITH r AS (
WITH b AS (SELECT response_id, company, body FROM api_response
           WHERE endpoint = 'customers' AND http_status = 200 AND json_valid(body)
             AND json_type(body) = 'OBJECT' AND json_type(body, '$.value') = 'ARRAY'),
e AS (SELECT response_id, company, unnest(json_extract(body, '$.value[*]')) AS rec FROM b),
k AS (SELECT *, json_keys(rec) AS ks FROM e)
SELECT response_id, company,
  rec ->> ('$."' || list_filter(ks, lambda x: lower(x) = 'number')[1] || '"') AS number,
  rec ->> ('$."' || list_filter(ks, lambda x: lower(x) = 'displayname')[1] || '"') AS displayname,
  rec ->> ('$."' || list_filter(ks, lambda x: lower(x) = 'type')[1] || '"') AS type,
  rec ->> ('$."' || list_filter(ks, lambda x: lower(x) = 'country')[1] || '"') AS country,
  rec ->> ('$."' || list_filter(ks, lambda x: lower(x) = 'email')[1] || '"') AS email
FROM k
)
SELECT number, displayname, type, country, email FROM r WHERE email = ''
