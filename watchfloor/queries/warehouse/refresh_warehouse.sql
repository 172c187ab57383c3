SELECT * FROM kpi_monthly
