SELECT source_case_id, tenant_id, severity, status, case_outcome, closure_mode, opened_at, closed_at,
       assigned_analyst, closed_by, first_alert_at, mttd_minutes, mttr_minutes
FROM fact_incidents SEMI JOIN drilled_tenants USING (tenant_id)
WHERE severity IN ('medium', 'high', 'critical') AND status = 'closed'
  AND case_outcome = 'true_positive' AND closure_mode IN ('analyst', 'automation')
  AND opened_at >= '2024-02-01' AND opened_at < '2024-12-01'
