SELECT source_case_id, tenant_id, severity, status, occurred_at, opened_at, closed_at, case_outcome,
       assigned_team, assigned_analyst, close_principal AS closed_by,
       if(by_bot, closing_run_id, NULL) AS auto_closed_by_run_id,
       if(by_bot, 'automation', if(closed_at IS NULL, 'open', 'analyst')) AS closure_mode,
       first_alert_at,
       date_diff('microsecond', occurred_at, first_alert_at) / 6e7 AS mttd_minutes,
       date_diff('microsecond', opened_at, closed_at) / 6e7 AS mttr_minutes
FROM (SELECT *, close_principal = 'shuffle-bot' AS by_bot FROM stg_cases)
LEFT JOIN first_alerts USING (source_case_id)
LEFT JOIN auto_close_runs USING (source_case_id)
