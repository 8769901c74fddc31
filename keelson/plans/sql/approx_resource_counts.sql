-- Distinct resources per subscription and type (exact; the query estimates it).
SELECT subscription_id, resource_type, count(DISTINCT resource_id) AS resources
FROM cloud_resource GROUP BY subscription_id, resource_type
