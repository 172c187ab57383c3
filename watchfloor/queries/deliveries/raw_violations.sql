UNPIVOT (
    SELECT feed,
           count(delivery_id) - count(record_id) AS null_id,
           count(delivery_id) - count(tenant_id) AS null_tenant,
           count(delivery_id) FILTER (source_product IS NULL AND feed IN ('siem_alerts', 'customer_systems'))
               AS null_product,
           count(delivery_id) - count(source_event_time) AS null_event_time,
           count(delivery_id) - count(payload) AS null_payload,
           count(payload) FILTER (NOT json_valid(payload)) AS invalid_json,
           count(record_id) - count(DISTINCT record_id) AS duplicate_id
    FROM feed_names LEFT JOIN collector_records USING (feed)
    GROUP BY feed
) ON COLUMNS(* EXCLUDE (feed)) INTO NAME rule VALUE violating_rows
