SELECT DISTINCT ON (source_alert_id) * FROM delivered_alerts ORDER BY extracted_at DESC, delivery_id DESC
