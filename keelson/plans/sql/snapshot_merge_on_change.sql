-- Latest extract merged into the master, stamping only real changes.
WITH ts AS (SELECT max(extract_ts) AS t FROM account_stage),
src AS (SELECT DISTINCT account_no, name, account_type, city, country, email, credit_limit,
               currency_code, blocked
        FROM account_stage WHERE extract_ts = (SELECT t FROM ts))
SELECT m.account_no,
       CASE WHEN s.account_no IS NULL THEN m.name WHEN m.status = 'OK' AND m.name IS NOT DISTINCT FROM s.name AND m.account_type IS NOT DISTINCT FROM s.account_type AND m.city IS NOT DISTINCT FROM s.city AND m.country IS NOT DISTINCT FROM s.country AND m.email IS NOT DISTINCT FROM s.email AND m.credit_limit IS NOT DISTINCT FROM s.credit_limit AND m.currency_code IS NOT DISTINCT FROM s.currency_code AND m.blocked IS NOT DISTINCT FROM s.blocked THEN m.name ELSE s.name END AS name,
       CASE WHEN s.account_no IS NULL THEN m.account_type WHEN m.status = 'OK' AND m.name IS NOT DISTINCT FROM s.name AND m.account_type IS NOT DISTINCT FROM s.account_type AND m.city IS NOT DISTINCT FROM s.city AND m.country IS NOT DISTINCT FROM s.country AND m.email IS NOT DISTINCT FROM s.email AND m.credit_limit IS NOT DISTINCT FROM s.credit_limit AND m.currency_code IS NOT DISTINCT FROM s.currency_code AND m.blocked IS NOT DISTINCT FROM s.blocked THEN m.account_type ELSE s.account_type END AS account_type,
       CASE WHEN s.account_no IS NULL THEN m.city WHEN m.status = 'OK' AND m.name IS NOT DISTINCT FROM s.name AND m.account_type IS NOT DISTINCT FROM s.account_type AND m.city IS NOT DISTINCT FROM s.city AND m.country IS NOT DISTINCT FROM s.country AND m.email IS NOT DISTINCT FROM s.email AND m.credit_limit IS NOT DISTINCT FROM s.credit_limit AND m.currency_code IS NOT DISTINCT FROM s.currency_code AND m.blocked IS NOT DISTINCT FROM s.blocked THEN m.city ELSE s.city END AS city,
       CASE WHEN s.account_no IS NULL THEN m.country WHEN m.status = 'OK' AND m.name IS NOT DISTINCT FROM s.name AND m.account_type IS NOT DISTINCT FROM s.account_type AND m.city IS NOT DISTINCT FROM s.city AND m.country IS NOT DISTINCT FROM s.country AND m.email IS NOT DISTINCT FROM s.email AND m.credit_limit IS NOT DISTINCT FROM s.credit_limit AND m.currency_code IS NOT DISTINCT FROM s.currency_code AND m.blocked IS NOT DISTINCT FROM s.blocked THEN m.country ELSE s.country END AS country,
       CASE WHEN s.account_no IS NULL THEN m.email WHEN m.status = 'OK' AND m.name IS NOT DISTINCT FROM s.name AND m.account_type IS NOT DISTINCT FROM s.account_type AND m.city IS NOT DISTINCT FROM s.city AND m.country IS NOT DISTINCT FROM s.country AND m.email IS NOT DISTINCT FROM s.email AND m.credit_limit IS NOT DISTINCT FROM s.credit_limit AND m.currency_code IS NOT DISTINCT FROM s.currency_code AND m.blocked IS NOT DISTINCT FROM s.blocked THEN m.email ELSE s.email END AS email,
       CASE WHEN s.account_no IS NULL THEN m.credit_limit WHEN m.status = 'OK' AND m.name IS NOT DISTINCT FROM s.name AND m.account_type IS NOT DISTINCT FROM s.account_type AND m.city IS NOT DISTINCT FROM s.city AND m.country IS NOT DISTINCT FROM s.country AND m.email IS NOT DISTINCT FROM s.email AND m.credit_limit IS NOT DISTINCT FROM s.credit_limit AND m.currency_code IS NOT DISTINCT FROM s.currency_code AND m.blocked IS NOT DISTINCT FROM s.blocked THEN m.credit_limit ELSE s.credit_limit END AS credit_limit,
       CASE WHEN s.account_no IS NULL THEN m.currency_code WHEN m.status = 'OK' AND m.name IS NOT DISTINCT FROM s.name AND m.account_type IS NOT DISTINCT FROM s.account_type AND m.city IS NOT DISTINCT FROM s.city AND m.country IS NOT DISTINCT FROM s.country AND m.email IS NOT DISTINCT FROM s.email AND m.credit_limit IS NOT DISTINCT FROM s.credit_limit AND m.currency_code IS NOT DISTINCT FROM s.currency_code AND m.blocked IS NOT DISTINCT FROM s.blocked THEN m.currency_code ELSE s.currency_code END AS currency_code,
       CASE WHEN s.account_no IS NULL THEN m.blocked WHEN m.status = 'OK' AND m.name IS NOT DISTINCT FROM s.name AND m.account_type IS NOT DISTINCT FROM s.account_type AND m.city IS NOT DISTINCT FROM s.city AND m.country IS NOT DISTINCT FROM s.country AND m.email IS NOT DISTINCT FROM s.email AND m.credit_limit IS NOT DISTINCT FROM s.credit_limit AND m.currency_code IS NOT DISTINCT FROM s.currency_code AND m.blocked IS NOT DISTINCT FROM s.blocked THEN m.blocked ELSE s.blocked END AS blocked,
       m._note, m._crm_owner,
       CASE WHEN s.account_no IS NULL THEN 'Deleted' ELSE 'OK' END AS status,
       m.added,
       CASE WHEN s.account_no IS NULL THEN (CASE WHEN m.status = 'Deleted' THEN m.deleted ELSE (SELECT t FROM ts) END)
            WHEN m.status = 'OK' THEN m.deleted ELSE NULL END AS deleted,
       CASE WHEN s.account_no IS NULL THEN (CASE WHEN m.status = 'Deleted' THEN m.__modified_date ELSE (SELECT t FROM ts) END)
            WHEN m.status = 'OK' AND m.name IS NOT DISTINCT FROM s.name AND m.account_type IS NOT DISTINCT FROM s.account_type AND m.city IS NOT DISTINCT FROM s.city AND m.country IS NOT DISTINCT FROM s.country AND m.email IS NOT DISTINCT FROM s.email AND m.credit_limit IS NOT DISTINCT FROM s.credit_limit AND m.currency_code IS NOT DISTINCT FROM s.currency_code AND m.blocked IS NOT DISTINCT FROM s.blocked THEN m.__modified_date ELSE (SELECT t FROM ts) END AS __modified_date
FROM account_master m LEFT JOIN src s ON s.account_no = m.account_no
UNION ALL
SELECT s.*, NULL, NULL, 'OK', (SELECT t FROM ts), NULL, (SELECT t FROM ts)
FROM src s WHERE NOT EXISTS (SELECT 1 FROM account_master m WHERE m.account_no = s.account_no)
