SELECT * RENAME (alert_id AS related_alert_id, case_id AS related_case_id),
       epoch(ended_at) - epoch(started_at) AS runtime_seconds,
       (source_run_id IN (SELECT auto_closed_by_run_id FROM fact_incidents)) IS TRUE
           AS auto_closed_incident
FROM stg_runs
