WITH lifecycle AS (
    SELECT source_case_id,
           max(if(action = 'case opened', entry_at, NULL)) AS opened_at,
           max(if(action = 'case closed', entry_at, NULL)) AS closed_at,
           last(user_name ORDER BY lower(user_name), user_name)
               FILTER (action = 'case closed' AND user_name IS NOT NULL) AS close_principal
    FROM case_history_entries GROUP BY ALL
), coded AS (
    SELECT *,
           (payload ->> 'severity_id')::BIGINT AS severity_id,
           (payload ->> 'state_id')::BIGINT AS state_id,
           (payload ->> 'status_id')::BIGINT AS status_id
    FROM dfir_iris_cases
)
SELECT source_case_id, tenant_id,
       coalesce(MAP {4: 'low', 5: 'high', 6: 'critical'}[severity_id], 'medium') AS severity,
       if(state_id = 9, 'closed', 'open') AS status,
       if(state_id <> 9, NULL,
          coalesce(MAP {1: 'false_positive', 2: 'true_positive', 4: 'true_positive'}[status_id],
                   'undetermined')) AS case_outcome,
       make_timestamp(epoch_us((payload ->> '$.custom_attributes.soc.occurred_at')::TIMESTAMPTZ))
           AS occurred_at,
       opened_at, closed_at,
       payload ->> '$.custom_attributes.soc.assigned_team' AS assigned_team,
       payload ->> '$.owner.user_name' AS assigned_analyst,
       close_principal,
       payload ->> 'case_soc_id' AS source_alert_ref
FROM coded JOIN lifecycle USING (source_case_id)
