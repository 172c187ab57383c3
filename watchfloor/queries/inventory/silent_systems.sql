SELECT system_id, tenant_id, s.source_product, hostname,
       max(event_at) FILTER (event_at < '2024-12-02') AS last_alert_at
FROM stg_systems s LEFT JOIN stg_alerts USING (tenant_id, hostname)
WHERE monitored_from <= '2024-12-02' AND coalesce(monitored_to, 'infinity') >= '2025-01-01'
GROUP BY ALL
HAVING count(*) FILTER (event_at >= '2024-12-02' AND event_at < '2025-01-01') = 0
