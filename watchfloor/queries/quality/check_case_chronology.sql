SELECT source_case_id, tenant_id, occurred_at, opened_at, closed_at,
       (occurred_at > opened_at) IS TRUE AS occurred_after_opened,
       (opened_at > closed_at) IS TRUE AS opened_after_closed
FROM stg_cases WHERE status = 'closed' AND (occurred_after_opened OR opened_after_closed)
