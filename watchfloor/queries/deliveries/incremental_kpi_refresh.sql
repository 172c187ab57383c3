-- The KPI table of a full rebuild, with the merged records standing in for the raw tables.
WITH siem_alerts AS (
    SELECT record_id AS source_alert_id, * FROM merged_records WHERE feed = 'siem_alerts'
), dfir_iris_cases AS (
    SELECT record_id AS source_case_id, * FROM merged_records WHERE feed = 'dfir_iris_cases'
), shuffle_runs AS (
    SELECT record_id AS source_run_id, * FROM merged_records WHERE feed = 'shuffle_runs'
), customer_systems AS (
    SELECT record_id AS system_id, * FROM merged_records WHERE feed = 'customer_systems'
)
SELECT * FROM {kpi_monthly}
