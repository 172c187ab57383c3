SELECT source_alert_id, system_id, linked_case_id, tenant_id, source_product, reviewed_at,
       reviewed_by_analyst, if(reviewed_at IS NULL, 'review_time', 'reviewer') AS missing
FROM fact_alerts WHERE (reviewed_at IS NULL) <> (reviewed_by_analyst IS NULL)
