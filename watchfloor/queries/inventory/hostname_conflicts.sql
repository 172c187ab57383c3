SELECT *, alert_count * (system_count - 1) AS surplus_rows
FROM (
    SELECT hostname, count(*) AS system_count, count(DISTINCT tenant_id) AS tenant_count,
           (SELECT count(*) FROM stg_alerts a WHERE a.hostname = s.hostname) AS alert_count
    FROM stg_systems s WHERE hostname IS NOT NULL GROUP BY hostname HAVING count(*) > 1
)
