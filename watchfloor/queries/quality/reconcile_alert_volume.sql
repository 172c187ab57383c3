SELECT metric_month, tenant_id, total_alert_volume AS kpi_alert_volume,
       coalesce(sum(alert_count), 0)::BIGINT AS source_alert_volume, false AS mismatched
FROM kpi_monthly LEFT JOIN alert_volume_by_source_monthly USING (metric_month, tenant_id)
GROUP BY ALL
