SELECT card, metric_month, tenant_id, sum(amount)::BIGINT AS total
FROM (
    SELECT 'alert_volume' AS card, metric_month, tenant_id, total_alert_volume AS amount
    FROM kpi_monthly
    UNION ALL
    SELECT 'source_mix', metric_month, tenant_id, alert_count
    FROM alert_volume_by_source_monthly WHERE source_product IN ('FortiSIEM', 'SentinelOne')
    UNION ALL
    SELECT 'workload', date_trunc('month', shift_date)::DATE, tenant_id, reviewed_alert_count
    FROM alert_reviews_by_shift
    WHERE shift_name IN ('day', 'night') AND analyst IN ('Avorlin', 'Ambrix', 'caldrow')
)
WHERE metric_month BETWEEN '2024-04-01' AND '2024-09-01'
  AND tenant_id IN ('tn-001', 'tn-002', 'tn-003')
GROUP BY ALL
