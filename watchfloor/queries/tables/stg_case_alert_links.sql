SELECT source_case_id, payload ->> 'case_soc_id' AS source_alert_id
FROM dfir_iris_cases
WHERE source_alert_id IS NOT NULL
