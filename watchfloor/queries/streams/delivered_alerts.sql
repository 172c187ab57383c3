-- The loadable alert deliveries, staged.
SELECT * EXCLUDE (version) FROM alert_versions WHERE delivery_id IS NOT NULL
