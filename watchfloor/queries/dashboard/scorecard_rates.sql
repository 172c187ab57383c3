SELECT sum(false_positives) / nullif(sum(resolved_tp_fp_alerts), 0) AS false_positive_rate,
       sum(true_positive_alerts) / nullif(sum(resolved_tp_fp_alerts), 0) AS true_positive_rate,
       sum(escalated_alerts) / nullif(sum(total_alert_volume), 0) AS incident_escalation_rate
FROM kpi_monthly
