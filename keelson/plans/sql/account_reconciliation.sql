WITH e AS (
  SELECT DISTINCT * EXCLUDE (extract_ts) FROM account_stage
  WHERE extract_ts = (SELECT max(extract_ts) FROM account_stage)),
m AS (SELECT * FROM account_master WHERE status = 'OK'),
pairs AS (
  SELECT e.account_no, unnest([
    struct_pack(c := 'name', x := e.name, y := m.name),
    struct_pack(c := 'account_type', x := e.account_type, y := m.account_type),
    struct_pack(c := 'city', x := e.city, y := m.city),
    struct_pack(c := 'country', x := e.country, y := m.country),
    struct_pack(c := 'email', x := e.email, y := m.email),
    struct_pack(c := 'credit_limit', x := e.credit_limit::VARCHAR, y := m.credit_limit::VARCHAR),
    struct_pack(c := 'currency_code', x := e.currency_code, y := m.currency_code),
    struct_pack(c := 'blocked', x := e.blocked::VARCHAR, y := m.blocked::VARCHAR)]) AS v
  FROM e JOIN m ON e.account_no = m.account_no)
SELECT account_no, 'value' AS difference, v.c AS column_name, v.x AS extract_value, v.y AS master_value
FROM pairs WHERE v.x IS DISTINCT FROM v.y
UNION ALL
SELECT account_no, 'extract_only', NULL, NULL, NULL FROM e
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.account_no = e.account_no)
UNION ALL
SELECT account_no, 'master_only', NULL, NULL, NULL FROM m
WHERE NOT EXISTS (SELECT 1 FROM e WHERE m.account_no = e.account_no)
