WITH RECURSIVE nodes AS (
    SELECT feed, source_product, record_id, []::VARCHAR[] AS keys, payload::JSON AS node
    FROM raw_records
    UNION ALL
    SELECT feed, source_product, record_id,
           list_append(keys, if(keys = ['modification_history'], '*', member.key)), member.value
    FROM (
        SELECT *, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS member
        FROM nodes WHERE json_type(node) = 'OBJECT'
    )
)
SELECT feed, source_product, array_to_string(keys, '.') AS path,
       coalesce(MAP {'VARCHAR': 'string', 'BOOLEAN': 'boolean', 'NULL': 'null', 'OBJECT': 'object',
                     'ARRAY': 'array'}[coalesce(json_type(node), 'NULL')], 'number') AS json_type,
       count(DISTINCT record_id) AS record_count
FROM nodes WHERE len(keys) > 0 GROUP BY ALL
