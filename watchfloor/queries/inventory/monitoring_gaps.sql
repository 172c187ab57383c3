SELECT *, date_diff('microsecond', gap_from, gap_to) / 36e8 AS gap_hours
FROM (
    SELECT tenant_id, hostname,
           max(coalesce(monitored_to, 'infinity')) OVER (
               PARTITION BY tenant_id, hostname ORDER BY monitored_from
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS gap_from,
           monitored_from AS gap_to
    FROM stg_systems
    WHERE hostname IS NOT NULL AND monitored_from <= coalesce(monitored_to, 'infinity')
)
WHERE gap_from < gap_to
