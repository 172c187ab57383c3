WITH reached AS (
    SELECT source_alert_id, a.tenant_id, source_product,
           bool_or(reviewed_at IS NOT NULL) AS was_reviewed,
           bool_or(escalated_to_incident) AS was_escalated,
           bool_or(case_outcome = 'true_positive') AS was_confirmed,
           bool_or(closure_mode = 'automation') AS was_auto_closed
    FROM fact_alerts a LEFT JOIN fact_incidents ON source_case_id = linked_case_id
    GROUP BY ALL
)
SELECT ['tenant_product', 'tenant', 'product', 'total'][1 + grouping(tenant_id, source_product)] AS level,
       tenant_id, source_product, count(*) AS alerts,
       count(*) FILTER (was_reviewed) AS reviewed,
       count(*) FILTER (was_escalated) AS escalated,
       count(*) FILTER (was_confirmed) AS confirmed,
       count(*) FILTER (was_auto_closed) AS auto_closed
FROM reached GROUP BY CUBE (tenant_id, source_product) HAVING count(*) > 0
