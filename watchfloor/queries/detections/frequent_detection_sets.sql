WITH RECURSIVE fired AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY tenant_id, hostname, event_at::DATE) AS host_day,
           source_product || ':' || detection_name AS item
    FROM stg_alerts
    WHERE hostname IS NOT NULL AND detection_name IS NOT NULL AND event_at IS NOT NULL
), subsets AS (
    SELECT host_day, [item] AS detections FROM fired
    UNION ALL
    SELECT host_day, list_append(detections, item)
    FROM subsets JOIN fired USING (host_day)
    WHERE len(detections) < 4 AND item > detections[-1]
)
SELECT detections, count(*) AS host_days, count(*) / (SELECT max(host_day) FROM fired) AS support
FROM subsets WHERE len(detections) > 1
GROUP BY detections
HAVING count(*) >= 3 AND 200 * count(*) >= (SELECT max(host_day) FROM fired)
