-- Every stored or delivered version of an alert, staged.
WITH siem_alerts AS MATERIALIZED (
    SELECT version AS source_alert_id, * FROM record_versions WHERE feed = 'siem_alerts'
)
SELECT record_id AS source_alert_id, parsed.* EXCLUDE (source_alert_id), extracted_at, delivery_id, version
FROM {stg_alerts} parsed JOIN siem_alerts USING (source_alert_id)
