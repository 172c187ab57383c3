SELECT table_name, tenant_id, count(*) AS row_count
FROM (
    SELECT 'stg_cases' AS table_name, tenant_id FROM stg_cases
    UNION ALL SELECT 'stg_alerts', tenant_id FROM stg_alerts
    UNION ALL SELECT 'stg_runs', tenant_id FROM stg_runs
    UNION ALL SELECT 'stg_systems', tenant_id FROM stg_systems
    UNION ALL SELECT 'stg_case_alert_links', NULL FROM stg_case_alert_links
    UNION ALL SELECT 'fact_incidents', tenant_id FROM fact_incidents
    UNION ALL SELECT 'fact_alerts', tenant_id FROM fact_alerts
    UNION ALL SELECT 'fact_automation_runs', tenant_id FROM fact_automation_runs
    UNION ALL SELECT 'fact_customer_systems', tenant_id FROM fact_customer_systems
    UNION ALL SELECT 'kpi_monthly', tenant_id FROM kpi_monthly
    UNION ALL SELECT 'alert_volume_by_source_monthly', tenant_id FROM alert_volume_by_source_monthly
    UNION ALL SELECT 'alert_reviews_by_shift', tenant_id FROM alert_reviews_by_shift
)
GROUP BY ALL
