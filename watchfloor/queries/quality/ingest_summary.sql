SELECT feed, count(record_id) AS stored_rows, max(extracted_at) AS extracted_at
FROM feed_names LEFT JOIN raw_records USING (feed) GROUP BY feed
