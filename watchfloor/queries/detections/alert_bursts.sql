WITH spaced AS (
    SELECT *, event_at > lag(event_at) OVER (
               PARTITION BY tenant_id, hostname, source_product, detection_name ORDER BY event_at
           ) + INTERVAL 30 MINUTE AS breaks
    FROM stg_alerts
    WHERE hostname IS NOT NULL AND detection_name IS NOT NULL AND event_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (
               PARTITION BY tenant_id, hostname, source_product, detection_name ORDER BY event_at
           ) AS burst
    FROM spaced
)
SELECT tenant_id, hostname, source_product, detection_name,
       min(event_at) AS first_event_at, max(event_at) AS last_event_at, count(*) AS alert_count,
       count(*) FILTER (resolution = 'true_positive') AS true_positive_alerts
FROM numbered GROUP BY tenant_id, hostname, source_product, detection_name, burst
