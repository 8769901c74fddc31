-- Keys that appeared, disappeared, changed or conflict between consecutive extracts.
WITH r AS (SELECT DISTINCT * FROM account_stage WHERE account_no IS NOT NULL),
e AS (SELECT extract_ts, lag(extract_ts) OVER (ORDER BY extract_ts) AS prev_ts
      FROM (SELECT DISTINCT extract_ts FROM account_stage)),
g AS (SELECT extract_ts, account_no, count(*) AS k, min(name) AS name, min(account_type) AS account_type, min(city) AS city, min(country) AS country, min(email) AS email, min(credit_limit) AS credit_limit, min(currency_code) AS currency_code, min(blocked) AS blocked
      FROM r GROUP BY extract_ts, account_no),
n AS (SELECT e.extract_ts AS cmp, g.* EXCLUDE (extract_ts) FROM e JOIN g ON g.extract_ts = e.extract_ts
      WHERE e.prev_ts IS NOT NULL),
o AS (SELECT e.extract_ts AS cmp, g.* EXCLUDE (extract_ts) FROM e JOIN g ON g.extract_ts = e.prev_ts),
x AS (
SELECT coalesce(n.cmp, o.cmp) AS extract_ts, coalesce(n.account_no, o.account_no) AS account_no,
       CASE WHEN coalesce(n.k, 0) > 1 OR coalesce(o.k, 0) > 1 THEN 'conflict'
            WHEN o.account_no IS NULL THEN 'insert'
            WHEN n.account_no IS NULL THEN 'delete'
            WHEN n.name IS DISTINCT FROM o.name OR n.account_type IS DISTINCT FROM o.account_type OR n.city IS DISTINCT FROM o.city OR n.country IS DISTINCT FROM o.country OR n.email IS DISTINCT FROM o.email OR n.credit_limit IS DISTINCT FROM o.credit_limit OR n.currency_code IS DISTINCT FROM o.currency_code OR n.blocked IS DISTINCT FROM o.blocked THEN 'update' END AS change
FROM n FULL OUTER JOIN o ON n.cmp = o.cmp AND n.account_no = o.account_no)
SELECT * FROM x WHERE change IS NOT NULL
