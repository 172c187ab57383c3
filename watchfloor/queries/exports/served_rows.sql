-- Every row of the seven served tables, as its key and its columns.
SELECT 'fact_incidents' AS table_name, [source_case_id] AS row_key, to_json(t) AS cells FROM fact_incidents t
UNION ALL SELECT 'fact_alerts', [source_alert_id, system_id, linked_case_id], to_json(t) FROM fact_alerts t
UNION ALL SELECT 'fact_automation_runs', [source_run_id], to_json(t) FROM fact_automation_runs t
UNION ALL SELECT 'fact_customer_systems', [system_id], to_json(t) FROM fact_customer_systems t
UNION ALL SELECT 'kpi_monthly', [metric_month::VARCHAR, tenant_id], to_json(t) FROM kpi_monthly t
UNION ALL SELECT 'alert_volume_by_source_monthly', [metric_month::VARCHAR, tenant_id, source_product], to_json(t)
          FROM alert_volume_by_source_monthly t
UNION ALL SELECT 'alert_reviews_by_shift', [shift_date::VARCHAR, shift_name, tenant_id, analyst], to_json(t)
          FROM alert_reviews_by_shift t
