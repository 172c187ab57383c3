WITH offer AS (
    SELECT feed, count(delivery_id) AS offered_rows,
           (SELECT sum(violating_rows) = 0 FROM raw_violations) AS accepted
    FROM feed_names LEFT JOIN collector_records USING (feed) GROUP BY feed
), outcome AS (
    SELECT offer.*, if(accepted, offered_rows, stored_rows) AS stored_rows
    FROM offer JOIN ingest_summary USING (feed)
)
SELECT *, if(stored_rows = 0, NULL, if(accepted, TIMESTAMP '2025-02-02', TIMESTAMP '2025-02-01'))
           AS extracted_at
FROM outcome
