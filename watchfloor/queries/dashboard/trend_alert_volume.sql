SELECT metric_month, sum(total_alert_volume)::BIGINT AS total_alert_volume
FROM kpi_monthly GROUP BY ALL
