-- The names of the raw tables.
SELECT unnest(['siem_alerts', 'dfir_iris_cases', 'shuffle_runs', 'customer_systems']) AS feed
