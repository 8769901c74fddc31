-- Sales lines with a total under 1 (missing counts as 0) and quantity 42.
WITH b AS (SELECT response_id, body FROM api_response
           WHERE endpoint = 'salesLines' AND http_status = 200 AND json_valid(body)),
r AS (SELECT unnest(json_extract(body, '$.results[0].tables[0].rows[*]')) AS r FROM b),
t AS (SELECT (r ->> '$."Sheet[SalesOrderId]"')::BIGINT AS SalesOrderId,
             (r ->> '$."Sheet[Quantity]"')::DOUBLE AS Quantity,
             (r ->> '$."Sheet[LineTotal]"')::DOUBLE AS LineTotal FROM r)
SELECT * FROM t WHERE coalesce(LineTotal, 0) < 1 AND Quantity = 42
