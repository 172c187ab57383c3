-- The four raw tables in one shape, with times in UTC.
SELECT feed, record_id, tenant_id, source_product,
       make_timestamp(epoch_us(source_event_time)) AS source_event_time,
       make_timestamp(epoch_us(extracted_at)) AS extracted_at,
       payload
FROM (
    SELECT 'siem_alerts' AS feed, source_alert_id AS record_id, * FROM siem_alerts
    UNION ALL BY NAME SELECT 'dfir_iris_cases' AS feed, source_case_id AS record_id, * FROM dfir_iris_cases
    UNION ALL BY NAME SELECT 'shuffle_runs' AS feed, source_run_id AS record_id, * FROM shuffle_runs
    UNION ALL BY NAME SELECT 'customer_systems' AS feed, system_id AS record_id, * FROM customer_systems
)
