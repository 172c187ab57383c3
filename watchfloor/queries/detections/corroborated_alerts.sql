SELECT a.source_alert_id, tenant_id, hostname, a.source_product, a.event_at,
       count(*) AS corroborating_alerts, count(DISTINCT b.source_product) AS corroborating_products
FROM stg_alerts a JOIN stg_alerts b USING (tenant_id, hostname)
WHERE a.source_product <> b.source_product
  AND b.event_at BETWEEN a.event_at - INTERVAL 15 MINUTE AND a.event_at + INTERVAL 15 MINUTE
GROUP BY ALL
