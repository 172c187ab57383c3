WITH dated AS (
    SELECT *, if(reviewed_at IS NULL, event_at + INTERVAL 24 HOUR, greatest(event_at, reviewed_at)) AS known_at
    FROM stg_alerts WHERE detection_name IS NOT NULL AND event_at IS NOT NULL
), replayed AS (
    SELECT a.source_alert_id, a.tenant_id, a.source_product, a.event_at, a.resolution,
           count(v.resolution) >= 10
               AND 10 * count(*) FILTER (v.resolution = 'false_positive') >= 9 * count(v.resolution) AS muted
    FROM dated a
    LEFT JOIN (SELECT * FROM dated WHERE resolution <> 'undetermined') v
        ON v.tenant_id = a.tenant_id AND v.source_product = a.source_product
        AND v.detection_name = a.detection_name
        AND v.known_at >= a.event_at - INTERVAL 90 DAY AND v.known_at < a.event_at
    GROUP BY ALL
)
SELECT tenant_id, source_product, date_trunc('month', event_at)::DATE AS metric_month,
       count(*) AS alert_count,
       count(*) FILTER (muted) AS muted_alerts,
       count(*) FILTER (muted AND resolution = 'false_positive') AS muted_false_positives,
       count(*) FILTER (muted AND resolution = 'true_positive') AS muted_true_positives,
       count(*) FILTER (muted AND cited) AS muted_escalated
FROM (SELECT *, source_alert_id IN (SELECT source_alert_ref FROM stg_cases) AS cited FROM replayed)
GROUP BY ALL
