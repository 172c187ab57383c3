-- The raw tables after merging the deliveries.
SELECT feed, record_id, tenant_id,
       if(feed IN ('siem_alerts', 'customer_systems'), source_product, NULL) AS source_product,
       source_event_time, extracted_at, payload,
       CASE
           WHEN delivery_id IS NULL THEN 'kept'
           WHEN bool_or(delivery_id IS NULL) OVER record THEN 'updated'
           ELSE 'inserted'
       END AS outcome
FROM record_versions
WINDOW record AS (PARTITION BY feed, record_id)
QUALIFY version = max(version) OVER record
