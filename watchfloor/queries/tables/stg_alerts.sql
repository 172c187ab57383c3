SELECT source_alert_id, tenant_id, source_product,
       payload ->> 'incidentTitle' AS detection_name,
       CASE
           WHEN coalesce((payload ->> 'eventSeverity')::HUGEINT, 0) < 4 THEN 'low'
           WHEN (payload ->> 'eventSeverity')::HUGEINT < 7 THEN 'medium'
           WHEN (payload ->> 'eventSeverity')::HUGEINT < 10 THEN 'high'
           ELSE 'critical'
       END AS severity,
       epoch_ms((payload ->> 'incidentFirstSeen')::BIGINT) AS event_at,
       if((payload ->> 'incidentStatus')::BIGINT <> 0, 'closed', 'new') AS triage_status,
       coalesce(MAP {2: 'true_positive', 3: 'false_positive'}[(payload ->> 'incidentReso')::BIGINT],
                'undetermined') AS resolution,
       nullif(regexp_extract(payload ->> 'incidentTarget', 'hostName:([^,]+)', 1), '') AS hostname,
       epoch_ms((payload ->> 'incidentClearedTime')::BIGINT) AS reviewed_at,
       payload ->> 'incidentClearedUser' AS reviewed_by
FROM siem_alerts WHERE source_product = 'FortiSIEM'
UNION ALL
SELECT source_alert_id, tenant_id, source_product,
       payload ->> 'process',
       lower(payload ->> 'severity'),
       (payload ->> 'firstSeen')::TIMESTAMP,
       if((payload ->> 'handled') = 'true', 'closed', 'new'),
       coalesce(MAP {'Malicious': 'true_positive', 'Safe': 'false_positive',
                     'Likely Safe': 'false_positive'}[payload ->> 'classification'], 'undetermined'),
       payload ->> 'deviceName',
       NULL,
       NULL
FROM siem_alerts WHERE source_product = 'FortiEDR'
UNION ALL
SELECT source_alert_id, tenant_id, source_product,
       payload ->> '$.threatInfo.threatName',
       if((payload ->> '$.threatInfo.confidenceLevel') = 'malicious', 'high', 'medium'),
       make_timestamp(epoch_us(try_cast(payload ->> 'createdAt' AS TIMESTAMPTZ))),
       coalesce(MAP {'in_progress': 'in_progress', 'resolved': 'closed'}
                    [payload ->> '$.threatInfo.incidentStatus'], 'new'),
       if((payload ->> '$.threatInfo.analystVerdict') IN ('true_positive', 'false_positive'),
          payload ->> '$.threatInfo.analystVerdict', 'undetermined'),
       payload ->> '$.agentRealtimeInfo.agentComputerName',
       make_timestamp(epoch_us((payload ->> '$.threatTimeline.updatedAt')::TIMESTAMPTZ)),
       payload ->> '$.threatTimeline.username'
FROM siem_alerts WHERE source_product NOT IN ('FortiSIEM', 'FortiEDR')
