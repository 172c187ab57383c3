WITH covered AS (
    SELECT c.*, c.opened_at + to_minutes(t.target_minutes) AS due
    FROM stg_cases c
    JOIN resolution_targets t ON t.tenant_id = c.tenant_id AND lower(t.severity) = c.severity
        AND epoch_us(t.valid_from) <= epoch_us(c.opened_at)
    WHERE c.opened_at <= '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY source_case_id ORDER BY valid_from DESC, target_id DESC) = 1
), judged AS (
    SELECT *, CASE
               WHEN closed_at BETWEEN opened_at AND least(due, '2025-01-01') THEN 'met'
               WHEN due < '2025-01-01' THEN 'missed'
               ELSE 'pending'
           END AS verdict
    FROM covered
)
SELECT date_trunc('month', opened_at)::DATE AS metric_month, tenant_id, severity,
       count(*) FILTER (verdict = 'met') AS met,
       count(*) FILTER (verdict = 'missed') AS missed,
       count(*) FILTER (verdict = 'pending') AS pending,
       met / nullif(met + missed, 0) AS attainment
FROM judged GROUP BY 1, 2, 3
