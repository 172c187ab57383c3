WITH daily AS (
    SELECT tenant_id, event_at::DATE AS event_date, count(*) AS alert_count
    FROM stg_alerts WHERE event_at IS NOT NULL GROUP BY ALL
), baseline AS (
    SELECT d.tenant_id, d.event_date, d.alert_count, coalesce(p.alert_count, 0)::HUGEINT AS earlier
    FROM (SELECT *, unnest(generate_series(1, 28))::INT AS days_before FROM daily) d
    LEFT JOIN daily p ON p.tenant_id = d.tenant_id AND p.event_date = d.event_date - days_before
    WHERE d.alert_count >= 5 AND d.event_date - 28 >= (SELECT min(event_date) FROM daily)
)
SELECT tenant_id, event_date, alert_count,
       avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev
FROM baseline
GROUP BY tenant_id, event_date, alert_count
HAVING sum(alert_count - earlier) > 0
   AND sum(alert_count - earlier) * sum(alert_count - earlier)
       > 9 * (28 * sum(earlier * earlier) - sum(earlier) * sum(earlier))
