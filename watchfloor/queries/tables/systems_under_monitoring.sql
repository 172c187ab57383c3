WITH moments AS (
    SELECT tenant_id, event_at AS moment FROM stg_alerts
    UNION ALL SELECT tenant_id, opened_at FROM stg_cases
    UNION ALL SELECT tenant_id, unnest([monitored_from, monitored_to]) FROM stg_systems
), grid AS (
    SELECT tenant_id,
           unnest((SELECT generate_series(date_trunc('month', min(moment)), max(moment), INTERVAL 1 MONTH)
                   FROM moments))::DATE AS metric_month
    FROM (SELECT DISTINCT tenant_id FROM moments)
)
SELECT metric_month, tenant_id,
       count(*) FILTER (last_day(metric_month) + TIME '23:59:59'
                        BETWEEN monitored_from AND coalesce(monitored_to, 'infinity'))
           AS systems_under_monitoring
FROM grid LEFT JOIN stg_systems USING (tenant_id)
GROUP BY metric_month, tenant_id
