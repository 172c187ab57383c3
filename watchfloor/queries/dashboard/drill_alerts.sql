SELECT source_alert_id, tenant_id, source_product, detection_name, severity, triage_status, resolution,
       event_at, system_id, linked_case_id, reviewed_at, reviewed_by_analyst, review_shift_name
FROM fact_alerts SEMI JOIN drilled_tenants USING (tenant_id)
WHERE source_product IN ('FortiSIEM', 'FortiEDR') AND severity IN ('medium', 'high', 'critical')
  AND triage_status IN ('closed', 'escalated') AND resolution = 'true_positive'
  AND event_at >= '2024-02-01' AND event_at < '2024-12-01'
