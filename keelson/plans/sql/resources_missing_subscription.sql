-- Resources whose subscription is not listed.
SELECT resource_id, subscription_id, resource_type FROM cloud_resource r
WHERE NOT EXISTS (SELECT 1 FROM cloud_subscription s WHERE s.subscription_id = r.subscription_id)
