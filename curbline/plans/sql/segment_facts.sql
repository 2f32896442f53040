SELECT * FROM {{enrich_incidents}} WHERE trans_id IS NOT NULL
