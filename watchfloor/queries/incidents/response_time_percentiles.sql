SELECT date_trunc('month', opened_at)::DATE AS metric_month, tenant_id, metric,
       count(*) AS incident_count,
       quantile_cont(minutes, 0.5) AS p50_minutes,
       quantile_cont(minutes, 0.9) AS p90_minutes,
       quantile_cont(minutes, 0.95) AS p95_minutes
FROM (
    SELECT *, unnest(['mttd', 'mttr']) AS metric, unnest([mttd_minutes, mttr_minutes]) AS minutes
    FROM fact_incidents
)
WHERE opened_at IS NOT NULL AND minutes IS NOT NULL
GROUP BY ALL
