SELECT metric_month, sum(automatically_closed_incidents)::BIGINT AS automatically_closed_incidents
FROM kpi_monthly GROUP BY ALL
