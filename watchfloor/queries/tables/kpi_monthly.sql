WITH counts AS (
    SELECT metric_month, tenant_id, coalesce(COLUMNS(* EXCLUDE (metric_month, tenant_id)), 0)
    FROM (
        SELECT * FROM systems_under_monitoring
        LEFT JOIN incident_monthly USING (metric_month, tenant_id)
        LEFT JOIN alert_monthly USING (metric_month, tenant_id)
    )
)
SELECT metric_month, tenant_id, incidents_per_month, true_positive_incidents, false_positives,
       true_positive_alerts, resolved_tp_fp_alerts, escalated_alerts,
       false_positives / nullif(resolved_tp_fp_alerts, 0) AS false_positive_rate,
       true_positive_alerts / nullif(resolved_tp_fp_alerts, 0) AS true_positive_rate,
       escalated_alerts / nullif(total_alert_volume, 0) AS incident_escalation_rate,
       mttd_incident_count, total_mttd_minutes,
       total_mttd_minutes / nullif(mttd_incident_count, 0) AS mean_mttd_minutes,
       mttr_incident_count, total_mttr_minutes,
       total_mttr_minutes / nullif(mttr_incident_count, 0) AS mean_mttr_minutes,
       systems_under_monitoring, automatically_closed_incidents, total_alert_volume
FROM counts
