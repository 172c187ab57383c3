SELECT source_alert_id, tenant_id, source_product,
       min(source_alert_id) OVER alike AS original_alert_id, count(*) OVER alike AS copies
FROM siem_alerts
WINDOW alike AS (PARTITION BY tenant_id, source_product, payload)
QUALIFY source_alert_id <> original_alert_id
