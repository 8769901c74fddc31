-- Latest extract merged with keys compared ignoring case and trailing spaces.
WITH ts AS (SELECT max(extract_ts) AS t FROM account_stage),
src AS (SELECT DISTINCT account_no, name, account_type, city, country, email, credit_limit,
               currency_code, blocked
        FROM account_stage WHERE extract_ts = (SELECT t FROM ts))
SELECT m.account_no,
       CASE WHEN s.account_no IS NULL THEN m.name ELSE s.name END AS name,
       CASE WHEN s.account_no IS NULL THEN m.account_type ELSE s.account_type END AS account_type,
       CASE WHEN s.account_no IS NULL THEN m.city ELSE s.city END AS city,
       CASE WHEN s.account_no IS NULL THEN m.country ELSE s.country END AS country,
       CASE WHEN s.account_no IS NULL THEN m.email ELSE s.email END AS email,
       CASE WHEN s.account_no IS NULL THEN m.credit_limit ELSE s.credit_limit END AS credit_limit,
       CASE WHEN s.account_no IS NULL THEN m.currency_code ELSE s.currency_code END AS currency_code,
       CASE WHEN s.account_no IS NULL THEN m.blocked ELSE s.blocked END AS blocked,
       m._note, m._crm_owner,
       CASE WHEN s.account_no IS NULL THEN 'Deleted' ELSE 'OK' END AS status,
       m.added,
       CASE WHEN s.account_no IS NULL THEN (SELECT t FROM ts) ELSE m.deleted END AS deleted,
       (SELECT t FROM ts) AS __modified_date
FROM account_master m LEFT JOIN src s ON lower(rtrim(s.account_no)) = lower(rtrim(m.account_no))
UNION ALL
SELECT s.*, NULL, NULL, 'OK', (SELECT t FROM ts), (SELECT t FROM ts), NULL
FROM src s WHERE NOT EXISTS (SELECT 1 FROM account_master m
                             WHERE lower(rtrim(m.account_no)) = lower(rtrim(s.account_no)))
