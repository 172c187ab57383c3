-- Alert facts, given a table named matches that pairs alerts with their cases and systems.
SELECT source_alert_id, tenant_id, source_product, system_id, detection_name, severity, event_at,
       if(linked, 'escalated', triage_status) AS triage_status,
       resolution,
       source_case_id AS linked_case_id,
       review_time AS reviewed_at,
       if(inherits, assigned_analyst, reviewed_by) AS reviewed_by_analyst,
       CASE
           WHEN hour(review_time) < 6 OR hour(review_time) >= 22 THEN 'night'
           WHEN hour(review_time) < 14 THEN 'day'
           WHEN hour(review_time) < 22 THEN 'evening'
       END AS review_shift_name,
       review_time::DATE AS review_shift_date,
       event_at::DATE AS event_date_utc,
       date_trunc('month', event_at)::DATE AS metric_month,
       linked AS escalated_to_incident
FROM (
    SELECT *, source_case_id IS NOT NULL AS linked, linked AND source_product = 'FortiEDR' AS inherits,
           if(inherits, opened_at, reviewed_at) AS review_time
    FROM matches
)
