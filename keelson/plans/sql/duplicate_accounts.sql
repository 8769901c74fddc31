-- Chains of active accounts that share a name and country, or an email.
WITH RECURSIVE a AS (
  SELECT account_no, nullif(lower(trim(name, ' ')), '') AS name, nullif(lower(trim(country, ' ')), '') AS country,
         nullif(lower(trim(email, ' ')), '') AS email
  FROM account_master WHERE status = 'OK'),
links AS (
  SELECT x.account_no AS x, y.account_no AS y FROM a x JOIN a y ON x.name = y.name AND x.country = y.country
  UNION SELECT x.account_no, y.account_no FROM a x JOIN a y ON x.email = y.email),
reached AS (SELECT x, y FROM links UNION SELECT reached.x, links.y FROM reached JOIN links ON reached.y = links.x)
SELECT x AS account_no, min(y) AS group_id, count(DISTINCT y) AS accounts FROM reached GROUP BY x HAVING count(DISTINCT y) > 1
