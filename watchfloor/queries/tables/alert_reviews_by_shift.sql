SELECT review_shift_date AS shift_date, review_shift_name AS shift_name, tenant_id,
       reviewed_by_analyst AS analyst, count(reviewed_at) AS reviewed_alert_count
FROM fact_alerts GROUP BY ALL HAVING reviewed_alert_count > 0
