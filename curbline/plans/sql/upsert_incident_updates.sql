SELECT * EXCLUDE (withdrawn, update_id, version_no, valid_to)
FROM {{incident_versions}}
WHERE valid_to IS NULL AND NOT withdrawn
