WITH RECURSIVE reports AS (
    SELECT DISTINCT s.tenant_id, hostname, s.source_product, nullif(payload ->> 'agentId', '') AS agent
    FROM stg_alerts s JOIN siem_alerts USING (source_alert_id)
    WHERE hostname IS NOT NULL
), reached AS (
    SELECT tenant_id, hostname, hostname AS other_name FROM reports
    UNION
    SELECT reached.tenant_id, reached.hostname, far.hostname
    FROM reached
    JOIN reports near ON near.tenant_id = reached.tenant_id AND near.hostname = reached.other_name
    JOIN reports far
      ON far.tenant_id = near.tenant_id AND far.source_product = near.source_product
     AND far.agent = near.agent
)
SELECT tenant_id, hostname, min(other_name) AS machine_name, count(*) AS name_count
FROM reached GROUP BY ALL
