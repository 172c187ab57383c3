SELECT a.tenant_id, a.hostname, min(s.hostname) AS listed_hostname,
       count(DISTINCT source_alert_id) AS alert_count
FROM (SELECT * FROM stg_alerts ANTI JOIN stg_systems USING (tenant_id, hostname)) a
JOIN stg_systems s
  ON s.tenant_id = a.tenant_id
 AND lower(split_part(trim(s.hostname), '.', 1)) = lower(split_part(trim(a.hostname), '.', 1))
WHERE NOT regexp_full_match(s.hostname, '[\s\d.]*')
GROUP BY ALL
