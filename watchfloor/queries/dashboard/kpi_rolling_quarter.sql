SELECT k.metric_month, k.tenant_id, count(*) AS months_covered,
       sum(p.total_alert_volume)::BIGINT AS alert_volume,
       sum(p.false_positives) / nullif(sum(p.resolved_tp_fp_alerts), 0) AS false_positive_rate,
       sum(p.total_mttr_minutes) / nullif(sum(p.mttr_incident_count), 0) AS mttr_minutes,
       max(k.total_alert_volume - p.total_alert_volume)
           FILTER (date_diff('month', p.metric_month, k.metric_month) = 1) AS alert_volume_change
FROM kpi_monthly k
JOIN kpi_monthly p
  ON p.tenant_id = k.tenant_id AND date_diff('month', p.metric_month, k.metric_month) BETWEEN 0 AND 2
GROUP BY k.metric_month, k.tenant_id
