SELECT table_name, tenant_id,
       sum(if(later, 0, row_count))::BIGINT AS rows_before,
       sum(if(later, row_count, 0))::BIGINT AS rows_after,
       sum(if(later, 0, linked))::BIGINT AS linked_before,
       sum(if(later, linked, 0))::BIGINT AS linked_after
FROM (
    SELECT *, false AS later FROM {rows_per_tenant}
    UNION ALL (
        WITH siem_alerts AS (SELECT * FROM main.siem_alerts WHERE tenant_id <> 'tn-003'),
             dfir_iris_cases AS (SELECT * FROM main.dfir_iris_cases WHERE tenant_id <> 'tn-003'),
             shuffle_runs AS (SELECT * FROM main.shuffle_runs WHERE tenant_id <> 'tn-003'),
             customer_systems AS (SELECT * FROM main.customer_systems WHERE tenant_id <> 'tn-003')
        SELECT *, true FROM {rows_per_tenant}
    )
)
GROUP BY ALL
