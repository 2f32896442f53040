WITH edited AS (
    SELECT * FROM streets ANTI JOIN street_edits USING (street_id)
    UNION ALL
    SELECT * EXCLUDE (edit_id, withdrawn) FROM street_edits
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY street_id) AND NOT withdrawn
)
SELECT incident_id, street_id,
       CASE WHEN now.street_id IS NULL THEN 'lost' WHEN was.street_id IS NULL THEN 'gained'
            ELSE 'renumbered' END AS change_kind,
       was.trans_id AS old_trans_id, now.trans_id AS new_trans_id
FROM {{nearest_street}} was
FULL JOIN (WITH streets AS (FROM edited) FROM {{nearest_street}}) now USING (incident_id, street_id)
WHERE change_kind != 'renumbered' OR was.trans_id IS DISTINCT FROM now.trans_id
