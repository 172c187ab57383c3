SELECT date_trunc('month', opened_at)::DATE AS metric_month, tenant_id,
       count(*) AS incidents_per_month,
       count(*) FILTER (case_outcome = 'true_positive') AS true_positive_incidents,
       count(*) FILTER (closure_mode = 'automation') AS automatically_closed_incidents,
       count(mttd_minutes) AS mttd_incident_count, sum(mttd_minutes) AS total_mttd_minutes,
       count(mttr_minutes) AS mttr_incident_count, sum(mttr_minutes) AS total_mttr_minutes
FROM fact_incidents GROUP BY ALL
