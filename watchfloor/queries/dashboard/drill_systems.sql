SELECT *
FROM fact_customer_systems SEMI JOIN drilled_tenants USING (tenant_id)
WHERE source_product IN ('FortiEDR', 'SentinelOne') AND still_monitored
  AND monitored_from >= '2023-09-01' AND monitored_from < '2024-12-01'
