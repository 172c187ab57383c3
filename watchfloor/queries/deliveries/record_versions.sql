-- Stored rows and loadable deliveries. Of two versions of a record, the higher number wins.
SELECT *, row_number() OVER (ORDER BY feed, record_id, extracted_at, delivery_id NULLS LAST) AS version
FROM (
    SELECT * FROM raw_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (copies, reason) FROM screened_deliveries WHERE reason IS NULL
)
