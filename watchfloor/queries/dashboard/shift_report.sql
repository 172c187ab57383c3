SELECT row_number() OVER (ORDER BY shift_date, shift_name, tenant_id, analyst NULLS LAST) AS position, *
FROM alert_reviews_by_shift QUALIFY position <= 12
