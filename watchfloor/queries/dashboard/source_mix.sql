SELECT metric_month, source_product, count(*) AS alert_count FROM fact_alerts GROUP BY ALL
