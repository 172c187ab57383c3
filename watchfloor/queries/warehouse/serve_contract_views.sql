SELECT table_name AS view_name, coalesce(sum(row_count), 0)::BIGINT AS row_count,
       count(tenant_id) AS tenant_count
FROM table_layers LEFT JOIN build_analytics USING (table_name)
WHERE layer IN ('fact', 'rollup')
GROUP BY ALL
