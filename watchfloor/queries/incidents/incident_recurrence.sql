SELECT i.source_case_id, i.tenant_id, i.closure_mode, i.closed_at,
       first(r.source_alert_id ORDER BY r.event_at, r.source_alert_id) AS next_alert_id,
       date_diff('microsecond', i.closed_at, min(r.event_at)) / 3.6e9 AS hours_to_next,
       count(*) FILTER (r.event_at <= i.closed_at + INTERVAL 30 DAY) AS repeat_alerts,
       count(*) FILTER (r.event_at <= i.closed_at + INTERVAL 30 DAY AND r.resolution = 'true_positive')
           AS repeat_true_positives
FROM fact_incidents i
JOIN stg_case_alert_links link USING (source_case_id)
JOIN stg_alerts o ON o.source_alert_id = link.source_alert_id
LEFT JOIN stg_alerts r
    ON r.tenant_id = o.tenant_id AND r.hostname = o.hostname
    AND r.source_product = o.source_product AND r.detection_name = o.detection_name
    AND r.source_alert_id <> o.source_alert_id AND r.event_at > i.closed_at
WHERE i.status = 'closed' AND i.closed_at IS NOT NULL
    AND o.hostname IS NOT NULL AND o.detection_name IS NOT NULL
GROUP BY 1, 2, 3, 4
