WITH figures AS (
    UNPIVOT (
        SELECT 'before' AS side, * FROM kpi_monthly
        UNION ALL SELECT 'after', * FROM incremental_kpi_refresh
    )
    ON incidents_per_month, true_positive_incidents, automatically_closed_incidents, total_alert_volume,
       false_positives, true_positive_alerts, escalated_alerts, systems_under_monitoring
    INTO NAME measure VALUE figure
)
SELECT metric_month, tenant_id, measure,
       max(figure) FILTER (side = 'before') AS value_before,
       coalesce(max(figure) FILTER (side = 'after'), 0) AS value_after,
       value_after - value_before AS difference
FROM figures GROUP BY metric_month, tenant_id, measure HAVING difference <> 0
