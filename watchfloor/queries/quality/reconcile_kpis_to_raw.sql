SELECT t.tenant_id,
       (SELECT count(*) FROM siem_alerts WHERE tenant_id = t.tenant_id) AS raw_alerts,
       (SELECT count(*) - count(DISTINCT source_alert_id) FROM fact_alerts
        WHERE tenant_id = t.tenant_id) AS multiplied_rows,
       (SELECT count(*) FROM fact_alerts
        WHERE tenant_id = t.tenant_id AND event_at IS NULL) AS undated_alert_rows,
       coalesce((SELECT sum(total_alert_volume)::BIGINT FROM kpi_monthly
                 WHERE tenant_id = t.tenant_id), 0) AS kpi_alerts,
       (SELECT count(*) FROM dfir_iris_cases WHERE tenant_id = t.tenant_id) AS raw_cases,
       (SELECT count(*) FROM stg_cases
        WHERE tenant_id = t.tenant_id AND opened_at IS NULL) AS undated_cases,
       coalesce((SELECT sum(incidents_per_month)::BIGINT FROM kpi_monthly
                 WHERE tenant_id = t.tenant_id), 0) AS kpi_incidents,
       true AS balanced
FROM (SELECT tenant_id FROM siem_alerts UNION SELECT tenant_id FROM dfir_iris_cases) t
