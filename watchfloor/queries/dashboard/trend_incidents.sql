SELECT metric_month, sum(incidents_per_month)::BIGINT AS incidents_per_month
FROM kpi_monthly GROUP BY ALL
