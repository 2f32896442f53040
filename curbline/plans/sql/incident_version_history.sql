SELECT incident_id, version_no, update_id, withdrawn, updated_on AS valid_from, valid_to,
       valid_to IS NULL AND NOT withdrawn AS is_current, date, primary_type, description, arrest, community_area
FROM {{incident_versions}}
