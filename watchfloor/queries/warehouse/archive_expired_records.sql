WITH staying AS (
    SELECT source_case_id, source_alert_ref
    FROM stg_cases JOIN raw_records ON feed = 'dfir_iris_cases' AND record_id = source_case_id
    WHERE (source_event_time < '2024-07-01' AND status = 'closed' AND closed_at < '2024-07-01') IS NOT TRUE
), needed AS (
    SELECT 'dfir_iris_cases' AS feed, source_case_id AS record_id FROM staying
    UNION SELECT 'siem_alerts', source_alert_ref FROM staying
    UNION SELECT 'shuffle_runs', source_run_id FROM stg_runs JOIN staying ON case_id = source_case_id
    UNION SELECT 'customer_systems', system_id FROM customer_systems
)
SELECT feed, record_id, tenant_id,
       CASE
           WHEN source_event_time >= '2024-07-01' THEN 'recent'
           WHEN needed.feed IS NULL THEN 'archived'
           ELSE 'held'
       END AS outcome,
       sha256(payload) AS payload_sha256
FROM raw_records LEFT JOIN needed USING (feed, record_id)
