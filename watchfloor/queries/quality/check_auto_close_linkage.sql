SELECT source_case_id, tenant_id, status, closed_at
FROM stg_cases ANTI JOIN auto_close_runs USING (source_case_id)
WHERE close_principal = 'shuffle-bot'
