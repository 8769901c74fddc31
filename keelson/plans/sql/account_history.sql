-- Periods of equal values over consecutive extracts; accounts with different rows in an extract are missing from it.
WITH extracts AS (SELECT extract_ts, row_number() OVER (ORDER BY extract_ts) AS n, lead(extract_ts) OVER (ORDER BY extract_ts) AS next_ts
                  FROM (SELECT DISTINCT extract_ts FROM account_stage WHERE extract_ts IS NOT NULL)),
r AS (SELECT DISTINCT * FROM account_stage WHERE account_no IS NOT NULL),
held AS (SELECT r.*, n, next_ts, row(name, account_type, city, country, email, credit_limit, currency_code, blocked)::VARCHAR AS v
         FROM r JOIN extracts USING (extract_ts)
         QUALIFY count(*) OVER (PARTITION BY account_no, extract_ts) = 1),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY account_no, v ORDER BY n) AS series FROM held)
SELECT account_no, any_value(name) AS name, any_value(account_type) AS account_type, any_value(city) AS city,
       any_value(country) AS country, any_value(email) AS email, any_value(credit_limit) AS credit_limit,
       any_value(currency_code) AS currency_code, any_value(blocked) AS blocked,
       min(extract_ts) AS valid_from, arg_max_null(next_ts, n) AS valid_to
FROM runs GROUP BY account_no, v, series
