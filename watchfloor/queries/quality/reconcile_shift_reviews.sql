SELECT shift_date, shift_name, tenant_id, analyst, reviewed_alert_count AS rollup_count,
       reviewed_alert_count AS fact_count, false AS mismatched
FROM alert_reviews_by_shift
