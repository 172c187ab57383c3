SELECT source_run_id, tenant_id, workflow_name, result_status, started_at, ended_at, runtime_seconds,
       auto_closed_incident, related_alert_id, related_case_id
FROM fact_automation_runs SEMI JOIN drilled_tenants USING (tenant_id)
WHERE workflow_name IN ('auto-close-incident', 'isolate-endpoint') AND result_status = 'success'
  AND started_at >= '2024-02-01' AND started_at < '2024-12-01'
