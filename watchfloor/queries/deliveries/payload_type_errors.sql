WITH typed (format, kind, fields) AS (
    VALUES
        ('FortiSIEM', 'integer', ['eventSeverity', 'incidentStatus', 'incidentReso',
                                  'incidentFirstSeen', 'incidentClearedTime']),
        ('FortiEDR', 'boolean', ['handled']),
        ('FortiEDR', 'time', ['firstSeen']),
        ('siem_alerts', 'time', ['createdAt', 'threatTimeline.updatedAt']),
        ('dfir_iris_cases', 'integer', ['severity_id', 'state_id', 'status_id']),
        ('dfir_iris_cases', 'time', ['custom_attributes.soc.occurred_at']),
        ('dfir_iris_cases', 'trail', ['modification_history']),
        ('shuffle_runs', 'integer', ['started_at', 'completed_at']),
        ('shuffle_runs', 'json', ['execution_argument']),
        ('customer_systems', 'time', ['enrolled_at', 'retired_at'])
), found AS (
    SELECT DISTINCT delivery_id, feed, record_id, field, kind,
           if(json_valid(payload), payload, NULL) ->> ('$.' || field) AS text
    FROM collector_records
    SEMI JOIN feed_names USING (feed)
    JOIN (SELECT format, kind, unnest(fields) AS field FROM typed)
      ON format = if(feed = 'siem_alerts' AND source_product IN ('FortiSIEM', 'FortiEDR'),
                     source_product, feed)
)
SELECT delivery_id, feed, record_id, field
FROM found
WHERE text IS NOT NULL AND CASE kind
    WHEN 'integer' THEN regexp_full_match(text, '[+-]?[0-9]+')
    WHEN 'boolean' THEN text IN ('true', 'false')
    WHEN 'json' THEN json_valid(text)
    WHEN 'time' THEN try_cast(text AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match(
        text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?')
    WHEN 'trail' THEN json_type(try_cast(text AS JSON)) = 'OBJECT' AND [] = list_filter(
        json_keys(try_cast(text AS JSON)),
        lambda key: NOT regexp_full_match(key, '[+-]?[0-9]+(\.[0-9]+)?'))
END IS NOT TRUE
