SELECT source_case_id, tenant_id, status, opened_at, closed_at,
       CASE
           WHEN closed_at IS NULL THEN if(status = 'closed', 'closed_without_closing', NULL)
           WHEN closed_at < opened_at THEN if(status = 'closed', 'closed_after_reopening', NULL)
           WHEN status = 'open' THEN 'open_after_closing'
       END AS problem
FROM stg_cases WHERE problem IS NOT NULL
