-- Rows per merge action.
WITH ts AS (SELECT max(extract_ts) AS t FROM account_stage),
src AS (SELECT DISTINCT account_no, name, account_type, city, country, email, credit_limit,
               currency_code, blocked
        FROM account_stage WHERE extract_ts = (SELECT t FROM ts)),
p AS (
SELECT CASE WHEN s.account_no IS NOT NULL THEN (CASE WHEN m.status = 'Deleted' THEN 'revive' ELSE 'update' END)
            WHEN m.status = 'Deleted' THEN 'keep_deleted' ELSE 'delete' END AS action
FROM account_master m LEFT JOIN src s ON s.account_no = m.account_no
UNION ALL
SELECT 'insert' FROM src s WHERE NOT EXISTS (SELECT 1 FROM account_master m WHERE m.account_no = s.account_no))
SELECT action, count(*) AS rows FROM p GROUP BY action
