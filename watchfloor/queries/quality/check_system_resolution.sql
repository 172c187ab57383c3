SELECT count(*) AS alerts, count(*) - count(system_id) AS unresolved_system_id FROM fact_alerts
