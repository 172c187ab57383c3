WITH chosen AS (
    SELECT source_case_id, l.tenant_id, source_alert_id, system_ids
    FROM incident_lineage l JOIN stg_cases USING (source_case_id)
    WHERE case_outcome = 'true_positive'
), behind(source_case_id, tenant_id, feed, record_id) AS (
    SELECT source_case_id, tenant_id, 'dfir_iris_cases', source_case_id FROM chosen
    UNION SELECT source_case_id, tenant_id, 'siem_alerts', source_alert_id FROM chosen
    UNION SELECT source_case_id, tenant_id, 'customer_systems', unnest(system_ids) FROM chosen
    UNION SELECT source_case_id, chosen.tenant_id, 'shuffle_runs', source_run_id
          FROM chosen JOIN stg_runs ON case_id = source_case_id OR alert_id = source_alert_id
)
SELECT source_case_id, feed, record_id, tenant_id, source_event_time,
       row_number() OVER (PARTITION BY source_case_id ORDER BY source_event_time, feed, record_id) AS item_number,
       sha256(payload) AS payload_sha256
FROM behind JOIN raw_records USING (feed, record_id, tenant_id)
