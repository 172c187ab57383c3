SELECT DISTINCT ON (case_id) case_id AS source_case_id, source_run_id AS closing_run_id
FROM stg_runs
WHERE case_id IS NOT NULL AND result_status = 'success' AND workflow_name = 'auto-close-incident'
ORDER BY source_run_id
