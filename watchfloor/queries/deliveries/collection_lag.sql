SELECT feed, tenant_id, count(*) AS new_records, count(*) FILTER (lag_minutes > 1440) AS late_records,
       avg(lag_minutes) AS mean_lag_minutes, max(lag_minutes) AS max_lag_minutes
FROM (
    SELECT DISTINCT ON (feed, record_id)
           feed, tenant_id, date_diff('microsecond', source_event_time, extracted_at) / 6e7 AS lag_minutes
    FROM screened_deliveries ANTI JOIN raw_records USING (feed, record_id)
    WHERE reason IS NULL
    ORDER BY extracted_at, delivery_id
)
GROUP BY ALL
