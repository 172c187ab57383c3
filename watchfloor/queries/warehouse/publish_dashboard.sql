WITH scopes AS (
    SELECT DISTINCT tenant_id AS scope FROM kpi_monthly UNION ALL SELECT NULL
), months AS (
    SELECT scope, k.* FROM scopes LEFT JOIN kpi_monthly k
        ON coalesce(scope, tenant_id) = tenant_id AND metric_month BETWEEN '2024-02-01' AND '2024-11-01'
), sums AS (
    SELECT scope, metric_month, grouping(metric_month) = 1 AS overall, MAP {
               'true_positive_incidents': sum(true_positive_incidents)::DOUBLE,
               'false_positives': sum(false_positives),
               'automatically_closed_incidents': sum(automatically_closed_incidents),
               'total_alert_volume': sum(total_alert_volume),
               'systems_under_monitoring': sum(months.systems_under_monitoring),
               'incidents_per_month': sum(incidents_per_month),
               'false_positive_rate': sum(false_positives) / nullif(sum(resolved_tp_fp_alerts), 0),
               'true_positive_rate': sum(true_positive_alerts) / nullif(sum(resolved_tp_fp_alerts), 0),
               'incident_escalation_rate': sum(escalated_alerts) / nullif(sum(total_alert_volume), 0),
               'mttd_minutes': sum(total_mttd_minutes) / nullif(sum(mttd_incident_count), 0),
               'mttr_minutes': sum(total_mttr_minutes) / nullif(sum(mttr_incident_count), 0)
           } AS figures
    FROM months GROUP BY scope, ROLLUP (metric_month)
), layout AS (
    SELECT card, unnest(measures) AS measure FROM (VALUES
        ('scorecard_totals', ['true_positive_incidents', 'false_positives', 'total_alert_volume',
                              'automatically_closed_incidents', 'systems_under_monitoring']),
        ('scorecard_rates', ['false_positive_rate', 'true_positive_rate', 'incident_escalation_rate']),
        ('scorecard_response_times', ['mttd_minutes', 'mttr_minutes']),
        ('trend_alert_volume', ['total_alert_volume']),
        ('trend_incidents', ['incidents_per_month']),
        ('trend_rates', ['false_positive_rate', 'true_positive_rate', 'incident_escalation_rate']),
        ('trend_systems', ['systems_under_monitoring']),
        ('trend_auto_closed', ['automatically_closed_incidents'])
    ) cards(card, measures)
)
SELECT scope AS tenant_id, card, measure, metric_month,
       NULL AS source_product, NULL AS analyst, NULL AS shift_name, figures[measure] AS value
FROM sums JOIN layout ON overall = (card LIKE 'scorecard%')
WHERE overall OR metric_month IS NOT NULL
UNION ALL
SELECT scope, 'source_mix', 'alert_count', metric_month, source_product, NULL, NULL, sum(alert_count)::DOUBLE
FROM scopes JOIN alert_volume_by_source_monthly ON coalesce(scope, tenant_id) = tenant_id
WHERE metric_month BETWEEN '2024-02-01' AND '2024-11-01'
GROUP BY scope, metric_month, source_product
UNION ALL
SELECT scope, 'analyst_workload', 'reviewed_alert_count', NULL, NULL, analyst,
       coalesce(shift_name, 'all'), sum(reviewed_alert_count)::DOUBLE
FROM scopes JOIN alert_reviews_by_shift ON coalesce(scope, tenant_id) = tenant_id
WHERE shift_date BETWEEN '2024-02-01' AND '2024-11-30'
GROUP BY scope, analyst, ROLLUP (shift_name)
