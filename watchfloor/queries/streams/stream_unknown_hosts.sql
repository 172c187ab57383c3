SELECT tenant_id, hostname, count(DISTINCT source_alert_id) AS alert_count,
       min(event_at) AS first_event_at, max(event_at) AS last_event_at
FROM delivered_alerts ANTI JOIN stg_systems USING (hostname)
WHERE hostname IS NOT NULL GROUP BY ALL
