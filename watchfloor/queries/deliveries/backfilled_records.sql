-- The merged raw tables after restoring November and December 2024 from the exports.
WITH replaced AS (
    SELECT * FROM merged_records
    WHERE source_event_time >= TIMESTAMP '2024-11-01' AND source_event_time < TIMESTAMP '2025-01-01'
), offered AS (
    SELECT * FROM raw_records AS exported
    WHERE source_event_time >= TIMESTAMP '2024-11-01' AND source_event_time < TIMESTAMP '2025-01-01'
       OR EXISTS (SELECT 1 FROM replaced
                  WHERE replaced.feed = exported.feed AND replaced.record_id = exported.record_id)
)
SELECT offered.* REPLACE (TIMESTAMP '2025-02-01' AS extracted_at),
       CASE
           WHEN earlier.payload IS NULL THEN 'inserted'
           WHEN earlier.payload = offered.payload AND earlier.tenant_id = offered.tenant_id
                AND earlier.source_event_time = offered.source_event_time
                AND earlier.source_product IS NOT DISTINCT FROM offered.source_product THEN 'kept'
           ELSE 'updated'
       END AS outcome
FROM offered LEFT JOIN merged_records AS earlier USING (feed, record_id)
UNION ALL BY NAME
SELECT * REPLACE (NULL::VARCHAR AS payload, 'deleted' AS outcome)
FROM replaced ANTI JOIN offered USING (feed, record_id)
UNION ALL BY NAME
SELECT * REPLACE ('kept' AS outcome)
FROM merged_records ANTI JOIN replaced USING (feed, record_id) ANTI JOIN offered USING (feed, record_id)
