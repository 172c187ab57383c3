WITH cited AS (
    SELECT source_case_id, c.tenant_id, source_alert_id, source_product, hostname
    FROM stg_cases c LEFT JOIN stg_alerts ON source_alert_id = source_alert_ref
), worked AS (
    SELECT source_case_id, r.* FROM cited JOIN stg_runs r ON case_id = source_case_id
    UNION
    SELECT source_case_id, r.* FROM cited JOIN stg_runs r ON alert_id = source_alert_id
), hosts AS (
    SELECT hostname, list(system_id ORDER BY system_id) AS ids FROM stg_systems GROUP BY hostname
)
SELECT cited.*, coalesce(ids, []) AS system_ids, count(source_run_id) AS run_count,
       count(*) FILTER (result_status = 'failure') AS failed_run_count, min(started_at) AS first_run_at
FROM cited LEFT JOIN hosts USING (hostname) LEFT JOIN worked USING (source_case_id)
GROUP BY ALL
