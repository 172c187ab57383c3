WITH steps AS (
    SELECT *, lag(user_name IGNORE NULLS) OVER trail AS previous_user,
           lag(if(action IN ('case opened', 'case closed'), action, NULL) IGNORE NULLS) OVER trail
               AS previous_action,
           lag(if(action = 'case opened', entry_at, NULL) IGNORE NULLS) OVER trail AS last_opened_at
    FROM case_history_entries
    WINDOW trail AS (PARTITION BY source_case_id ORDER BY entry_number)
)
SELECT source_case_id, tenant_id, count(entry_number) AS entry_count,
       count(*) FILTER (user_name <> previous_user) AS handoffs,
       count(*) FILTER (previous_action = 'case closed' AND action = 'case opened') AS reopenings,
       coalesce(sum(date_diff('microsecond', last_opened_at, entry_at))
                    FILTER (previous_action = 'case opened' AND action = 'case closed'), 0) / 6e7
           AS open_minutes
FROM steps GROUP BY source_case_id, tenant_id
