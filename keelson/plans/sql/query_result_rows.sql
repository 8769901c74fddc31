-- Rows of the first table of the first result of each sales-line response.
WITH b AS (SELECT response_id, body FROM api_response
           WHERE endpoint = 'salesLines' AND http_status = 200 AND json_valid(body)),
r AS (SELECT response_id, unnest(json_extract(body, '$.results[0].tables[0].rows[*]')) AS r FROM b)
SELECT response_id,
       (r ->> '$."Sheet[SalesOrderId]"')::BIGINT AS SalesOrderId,
       (r ->> '$."Sheet[Quantity]"')::DOUBLE AS Quantity,
       (r ->> '$."Sheet[LineTotal]"')::DOUBLE AS LineTotal
FROM r
