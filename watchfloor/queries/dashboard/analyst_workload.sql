SELECT analyst, coalesce(shift_name, 'all') AS shift_name,
       sum(reviewed_alert_count)::BIGINT AS reviewed_alert_count
FROM alert_reviews_by_shift
WHERE shift_date BETWEEN '2024-04-01' AND '2024-12-31'
GROUP BY analyst, ROLLUP (shift_name)
