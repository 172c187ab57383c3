SELECT if(reason IS NULL, feed, 'quarantine') AS destination, extracted_at::DATE AS extracted_date,
       count(*) AS deliveries, count(DISTINCT record_id) AS records
FROM screened_deliveries GROUP BY ALL
