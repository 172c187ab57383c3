SELECT metric_month, tenant_id,
       count(*) AS total_alert_volume,
       count(*) FILTER (resolution = 'false_positive') AS false_positives,
       count(*) FILTER (resolution = 'true_positive') AS true_positive_alerts,
       false_positives + true_positive_alerts AS resolved_tp_fp_alerts,
       count(linked_case_id) AS escalated_alerts
FROM fact_alerts GROUP BY metric_month, tenant_id
