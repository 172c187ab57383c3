WITH dfir_iris_cases AS MATERIALIZED (
    SELECT delivery_id AS source_case_id, * FROM screened_deliveries
    WHERE feed = 'dfir_iris_cases' AND reason IS NULL
)
SELECT record_id AS source_case_id, source_alert_id,
       min(date_diff('microsecond', event_at, opened_at)) / 6e7 AS minutes_to_escalate
FROM {stg_cases} parsed
JOIN dfir_iris_cases USING (source_case_id)
JOIN delivered_alerts ON source_alert_id = source_alert_ref
WHERE opened_at BETWEEN event_at AND event_at + INTERVAL 24 HOUR
GROUP BY record_id, source_alert_id
