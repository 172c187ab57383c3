-- Each delivery once, with its number of copies and the reason to quarantine it, if any.
SELECT * REPLACE (make_timestamp(epoch_us(source_event_time)) AS source_event_time,
                  make_timestamp(epoch_us(extracted_at)) AS extracted_at),
       CASE
           WHEN feed NOT IN (SELECT feed FROM feed_names) THEN 'unknown_feed'
           WHEN record_id IS NULL OR tenant_id IS NULL OR source_event_time IS NULL OR payload IS NULL
                OR source_product IS NULL AND feed IN ('siem_alerts', 'customer_systems')
               THEN 'missing_field'
           WHEN NOT json_valid(payload) THEN 'invalid_json'
           WHEN delivery_id IN (SELECT delivery_id FROM payload_type_errors) THEN 'unreadable_value'
       END AS reason
FROM (SELECT *, count(*) AS copies FROM collector_records GROUP BY ALL)
