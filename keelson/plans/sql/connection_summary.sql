-- One row per connection id, each attribute's maximum taken separately.
SELECT connection_guid, max(connection_name) AS connection_name, max(host_type) AS host_type
FROM data_connection GROUP BY connection_guid
