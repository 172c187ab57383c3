SELECT system_id, tenant_id, hostname, monitored_from, monitored_to,
       if(monitored_from IS NULL, 'no_start', 'ends_before_start') AS problem
FROM stg_systems WHERE monitored_from IS NULL OR monitored_to < monitored_from
