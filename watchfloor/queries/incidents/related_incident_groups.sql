WITH RECURSIVE ties AS (
    SELECT *
    FROM (SELECT * FROM stg_case_alert_links UNION SELECT case_id, alert_id FROM stg_runs)
    SEMI JOIN dfir_iris_cases USING (source_case_id)
    SEMI JOIN siem_alerts USING (source_alert_id)
), reached AS (
    SELECT source_case_id, source_case_id AS relative FROM dfir_iris_cases
    UNION
    SELECT reached.source_case_id, far.source_case_id
    FROM reached
    JOIN ties near ON near.source_case_id = reached.relative
    JOIN ties far ON far.source_alert_id = near.source_alert_id
)
SELECT source_case_id, min(relative) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
