-- The rows of all sixteen tables per tenant, and those among them that are linked to another feed.
SELECT table_name, tenant_id, row_count, 0 AS linked FROM build_analytics
UNION ALL SELECT feed, tenant_id, 1, 0 FROM raw_records
UNION ALL SELECT 'fact_alerts', tenant_id, 0, 1 FROM fact_alerts WHERE linked_case_id IS NOT NULL
UNION ALL SELECT 'fact_incidents', tenant_id, 0, 1 FROM fact_incidents WHERE first_alert_at IS NOT NULL
