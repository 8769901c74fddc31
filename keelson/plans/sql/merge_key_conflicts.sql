-- Suspect rows of the latest extract: null, repeated or untrimmed keys.
WITH ts AS (SELECT max(extract_ts) AS t FROM account_stage),
src AS (SELECT DISTINCT account_no, name, account_type, city, country, email, credit_limit,
               currency_code, blocked
        FROM account_stage WHERE extract_ts = (SELECT t FROM ts)),
c AS (SELECT *, count(*) OVER (PARTITION BY account_no) AS n FROM src),
r AS (SELECT account_no, name,
             CASE WHEN account_no IS NULL THEN 'null_key' WHEN n > 1 THEN 'duplicate_key'
                  WHEN regexp_matches(account_no, '^\s|\s$') THEN 'untrimmed_key' END AS reason
      FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
