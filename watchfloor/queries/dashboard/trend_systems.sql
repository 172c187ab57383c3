SELECT metric_month, sum(systems_under_monitoring)::BIGINT AS systems_under_monitoring
FROM kpi_monthly GROUP BY ALL
