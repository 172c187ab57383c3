SELECT tenant_id, workflow_name, date_trunc('month', started_at)::DATE AS metric_month,
       count(*) AS run_count,
       avg((result_status = 'success')::INT) AS success_rate,
       count(*) FILTER (auto_closed_incident) AS auto_closed_incidents,
       avg(runtime_seconds) FILTER (runtime_seconds >= 0) AS mean_runtime_seconds,
       max(runtime_seconds) FILTER (runtime_seconds >= 0) AS max_runtime_seconds
FROM fact_automation_runs GROUP BY ALL
