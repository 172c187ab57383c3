SELECT date_trunc('hour', event_at) AS hour_start, tenant_id, source_product,
       count(DISTINCT source_alert_id) AS alert_count
FROM delivered_alerts WHERE event_at IS NOT NULL GROUP BY ALL
