-- Resources with no tags at all.
SELECT resource_id, subscription_id, resource_type FROM cloud_resource
WHERE tags IS NULL OR cardinality(tags) = 0
