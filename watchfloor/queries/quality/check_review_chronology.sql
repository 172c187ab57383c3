SELECT source_alert_id, tenant_id, source_product, event_at, reviewed_at,
       date_diff('microsecond', reviewed_at, event_at) / 6e7 AS minutes_early
FROM stg_alerts WHERE reviewed_at < event_at
