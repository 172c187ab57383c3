WITH polls AS (
    SELECT DISTINCT ON (source_alert_id, extracted_at) *,
           [severity, triage_status, resolution, reviewed_by] AS state
    FROM alert_versions ORDER BY version DESC
), turns AS (
    SELECT * FROM polls
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY source_alert_id ORDER BY extracted_at)
)
SELECT source_alert_id, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY source_alert_id ORDER BY extracted_at) AS valid_to,
       valid_to IS NULL AS is_current, severity, triage_status, resolution, reviewed_by
FROM turns
