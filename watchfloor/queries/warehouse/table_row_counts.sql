SELECT layer, table_name, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM table_layers
LEFT JOIN (
    SELECT table_name, row_count FROM build_analytics
    UNION ALL SELECT feed, stored_rows FROM ingest_summary
) USING (table_name)
GROUP BY ALL
