SELECT source_run_id, tenant_id,
       payload ->> '$.workflow.name' AS workflow_name,
       epoch_ms(1000 * (payload ->> 'started_at')::BIGINT) AS started_at,
       epoch_ms(1000 * (payload ->> 'completed_at')::BIGINT) AS ended_at,
       if((payload ->> 'status') = 'FINISHED', 'success', 'failure') AS result_status,
       argument ->> 'alert_id' AS alert_id,
       argument ->> 'case_id' AS case_id
FROM (SELECT *, payload ->> 'execution_argument' AS argument FROM shuffle_runs)
