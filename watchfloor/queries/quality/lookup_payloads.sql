SELECT * EXCLUDE (extracted_at)
FROM raw_records
WHERE feed = 'dfir_iris_cases' AND record_id IN ('CS-4', 'CS-41')
   OR feed = 'siem_alerts' AND record_id IN ('AL-0', 'AL-1', 'AL-17', 'AL-230')
