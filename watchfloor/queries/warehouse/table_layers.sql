-- Every table of the warehouse with its layer.
SELECT 'raw' AS layer, feed AS table_name FROM feed_names
UNION ALL
SELECT 'staging', unnest(['stg_cases', 'stg_alerts', 'stg_runs', 'stg_systems', 'stg_case_alert_links'])
UNION ALL
SELECT 'fact', unnest(['fact_incidents', 'fact_alerts', 'fact_automation_runs', 'fact_customer_systems'])
UNION ALL
SELECT 'rollup', unnest(['kpi_monthly', 'alert_volume_by_source_monthly', 'alert_reviews_by_shift'])
