SELECT source_alert_id, tenant_id, hostname, event_at,
       if(candidates = 0, 'unknown_host', if(last_system_id IS NULL, 'not_enrolled', 'retired')) AS reason,
       last_system_id
FROM (
    SELECT source_alert_id, tenant_id, hostname, event_at, count(system_id) AS candidates,
           first(system_id ORDER BY monitored_to DESC, system_id) FILTER (monitored_to < event_at)
               AS last_system_id,
           count(*) FILTER (event_at BETWEEN monitored_from AND coalesce(monitored_to, 'infinity'))
               AS covering
    FROM stg_alerts LEFT JOIN stg_systems USING (tenant_id, hostname)
    WHERE hostname IS NOT NULL AND event_at IS NOT NULL
    GROUP BY source_alert_id, tenant_id, hostname, event_at
)
WHERE covering = 0
