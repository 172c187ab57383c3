SELECT c.source_case_id, a.event_at AS first_alert_at
FROM stg_cases c
JOIN stg_alerts a ON a.source_alert_id = c.source_alert_ref AND a.event_at >= c.occurred_at
