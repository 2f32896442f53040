-- The located incidents with their flags.
SELECT c.*, x, y FROM {{classified_incidents}} c JOIN {{located_incidents}} USING (incident_id)
