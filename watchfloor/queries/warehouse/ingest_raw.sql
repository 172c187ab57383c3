SELECT feed, record_id, tenant_id, source_product, source_event_time,
       TIMESTAMP '2025-02-01' AS extracted_at, sha256(payload) AS payload_sha256
FROM raw_records
