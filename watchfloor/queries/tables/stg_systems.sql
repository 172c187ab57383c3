SELECT system_id, tenant_id, fields[1] AS source_product, fields[2] AS hostname,
       make_timestamp(epoch_us(fields[3]::TIMESTAMPTZ)) AS monitored_from,
       make_timestamp(epoch_us(fields[4]::TIMESTAMPTZ)) AS monitored_to
FROM (
    SELECT *, json_extract_string(payload, ['sensor', 'hostname', 'enrolled_at', 'retired_at']) AS fields
    FROM customer_systems
)
