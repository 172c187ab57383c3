SELECT reference_kind, source_id, c.tenant_id, target_id,
       if(t.record_id IS NULL, 'missing', 'other_tenant') AS problem, t.tenant_id AS target_tenant_id
FROM (
    SELECT 'case_to_alert' AS reference_kind, source_case_id AS source_id, tenant_id,
           'siem_alerts' AS feed, source_alert_ref AS target_id
    FROM stg_cases
    UNION ALL SELECT 'run_to_alert', source_run_id, tenant_id, 'siem_alerts', alert_id FROM stg_runs
    UNION ALL SELECT 'run_to_case', source_run_id, tenant_id, 'dfir_iris_cases', case_id FROM stg_runs
) c
LEFT JOIN raw_records t ON t.feed = c.feed AND t.record_id = c.target_id
WHERE target_id IS NOT NULL AND t.tenant_id IS DISTINCT FROM c.tenant_id
