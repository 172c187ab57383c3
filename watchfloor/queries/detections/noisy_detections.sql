SELECT tenant_id,
       row_number() OVER (
           PARTITION BY tenant_id ORDER BY false_positives DESC, source_product, detection_name
       ) AS position,
       source_product, detection_name, alert_count, false_positives,
       false_positives / resolved AS false_positive_rate
FROM (
    SELECT tenant_id, source_product, detection_name, count(*) AS alert_count,
           count(*) FILTER (resolution = 'false_positive') AS false_positives,
           count(*) FILTER (resolution <> 'undetermined') AS resolved
    FROM stg_alerts WHERE detection_name IS NOT NULL GROUP BY ALL
)
WHERE false_positives > 0
QUALIFY position <= 10
