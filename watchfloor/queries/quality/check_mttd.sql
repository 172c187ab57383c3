SELECT count(tenths) AS mttd_defined, min(tenths) / 10 AS mttd_min, max(tenths) / 10 AS mttd_max
FROM (
    SELECT (date_diff('microsecond', occurred_at, first_alert_at) + 3000000) // 6000000 AS tenths
    FROM fact_incidents
)
