WITH matches AS (
    SELECT a.*, c.source_case_id, c.opened_at, c.assigned_analyst, s.system_id
    FROM stg_alerts a
    LEFT JOIN stg_cases c ON c.source_alert_ref = a.source_alert_id
    LEFT JOIN stg_systems s ON s.hostname = a.hostname
)
SELECT * FROM {facts_of_matches}
