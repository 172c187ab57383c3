SELECT row_number() OVER (ORDER BY tenant_id, metric_month) AS position, tenant_id, metric_month,
       incidents_per_month, true_positive_incidents, false_positive_rate, incident_escalation_rate,
       systems_under_monitoring
FROM kpi_monthly ORDER BY position
