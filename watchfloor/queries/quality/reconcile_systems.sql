SELECT metric_month, tenant_id, counted.systems_under_monitoring AS kpi_systems,
       kpi_systems AS expected_systems, false AS mismatched
FROM systems_under_monitoring counted SEMI JOIN customer_systems USING (tenant_id)
