WITH judged AS (
    SELECT *, opened_at + to_hours(MAP {'critical': 4, 'high': 12, 'medium': 48, 'low': 120}[severity]) AS due,
           CASE
               WHEN closed_at BETWEEN opened_at AND least(due, '2025-01-01') THEN 'met'
               WHEN due < '2025-01-01' THEN 'missed'
               ELSE 'pending'
           END AS verdict
    FROM stg_cases WHERE opened_at <= '2025-01-01'
)
SELECT date_trunc('month', opened_at)::DATE AS metric_month, tenant_id, severity,
       count(*) FILTER (verdict = 'met') AS met,
       count(*) FILTER (verdict = 'missed') AS missed,
       count(*) FILTER (verdict = 'pending') AS pending,
       met / nullif(met + missed, 0) AS attainment
FROM judged GROUP BY 1, 2, 3
